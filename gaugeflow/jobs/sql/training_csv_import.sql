WITH
cut AS (
    SELECT
        line_id, file_name,
        list_transform(string_split(line_text, ','), lambda cell: trim(cell, ' ' || chr(9) || chr(13))) AS cells,
        list_transform(cells, lambda cell: CASE
            WHEN regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(try_cast(cell AS DOUBLE))
            THEN try_cast(cell AS DOUBLE)
        END) AS numbers
    FROM training_lines
)
SELECT
    line_id, file_name,
    CASE
        WHEN cells = [''] THEN 'blank'
        WHEN cells[1] = 'Message.Log.Name1' THEN 'header'
        WHEN len(cells) != 40 THEN 'wrong_width'
        WHEN list_count(numbers[1:39]) < 39 THEN 'bad_feature'
        WHEN numbers[40] IN (0, 1) THEN 'ok'
        ELSE 'bad_label'
    END AS status,
    CASE WHEN status = 'ok' THEN numbers[1:39] END AS features,
    CASE WHEN status = 'ok' THEN numbers[40]::INTEGER END AS label
FROM cut
