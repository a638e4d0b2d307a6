"""Which licence each file is under: by its own notice, or else by the nearest licence file above it. All in SQL."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    exists,
    explode,
    expr,
    first,
    get,
    length,
    lit,
    log,
    lower,
    max_by,
    md5,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from gaugeflow.llm.workspace import stored
from gaugeflow.operators.frames import broadcast_if_small

_LICENSE_FILE_PATTERN = r"(?i)(^|/)((un)?licen[cs]e|copying|copyright)([-_][^/.]*)?(\.(txt|md|rst|lesser))?$"
_COMMENT_BLOCK_PATTERN = (
    r"(?s:(?:/\*|<!--).*?(?:\*/|-->|\z))|(?m:^[ \t]*(?:#|//|--|;|%).*\R?)++"
)
_PARAGRAPH_END = r"\n[^\w\n]*\n"
_LINE_END = r"\n"
_SENTENCE_END = r"\n|(?<=[a-z0-9][.!?])\s"
_COPYRIGHT_HOLDER_PATTERN = r"(?i)copyright\s*(\(c\)|©)?\s*\d{4}[^\n.]*"
_TERM_PATTERN = r"[a-z]+|[0-9]+(?:\.[0-9]+)?"
_DECIMALS = 6


def scan_licenses(
    files: DataFrame, templates: DataFrame, min_similarity: float = 0.7
) -> DataFrame:
    """One row per row of `files`, which has `doc_id`, `repo`, `path` and `text`; `templates` has `license` and `text`.

    Returns `doc_id`, `repo`, `path`, `license`, `similarity`, `origin` and `license_path`, the file that states the
    licence. The origin is `own` if the file does so itself. Otherwise it is `inherited` from a recognised licence file
    in the nearest directory above that has one, within the same repository. Without either, all four are null.

    Null and blank texts state nothing. A null repository is one like any other, a file without a path inherits nothing,
    and repeated rows get the same answer. Of several notices, the one that matches most counts, then the first by name.
    """
    files = files.select(struct("doc_id", "repo", "path").alias("file"), "text")
    weights = _template_weights(templates)
    passages = _extract_passages(files, _select_key_terms(weights, min_similarity))
    stated = stored(
        _best_matches(passages, _build_template_index(weights), min_similarity)
    )
    listed = files.select("file", _directory_of(col("file")).alias("directory"))
    inherited = stored(
        _resolve_inherited_licenses(
            listed.select("directory").dropna().distinct(), stated
        )
    )
    joined = listed.join(stated, "file", "left").join(inherited, "directory", "left")
    origin = when(col("own").isNotNull(), "own").when(
        col("inherited").isNotNull(), "inherited"
    )
    match = coalesce("own", "inherited")
    return joined.select(
        "file.*",
        match["license"].alias("license"),
        match["similarity"].alias("similarity"),
        origin.alias("origin"),
        match["path"].alias("license_path"),
    )


def _extract_passages(files: DataFrame, key_terms: list[str]) -> DataFrame:
    """Every licence file whole, and every comment block, paragraph, line and sentence that has one of `key_terms`."""

    def may_match(passage: Column) -> Column:
        return exists(_extract_terms(passage), lambda term: term.isin(key_terms))

    text = col("text")
    whole = when(
        col("file.path").rlike(_LICENSE_FILE_PATTERN) & text.isNotNull(), array(text)
    ).otherwise(array())
    splits = (split(text, end) for end in (_PARAGRAPH_END, _LINE_END, _SENTENCE_END))
    parts = array_distinct(
        concat(regexp_extract_all(text, lit(_COMMENT_BLOCK_PATTERN), 0), *splits)
    )
    # A text has all the terms of its passages, unless a holder is cut out of it differently than out of them.
    notices = when(
        text.rlike(_COPYRIGHT_HOLDER_PATTERN) | may_match(text),
        F.filter(parts, may_match),
    ).otherwise(array())
    return files.select("file", explode(array_union(whole, notices)).alias("text"))


def _select_key_terms(weights: DataFrame, min_similarity: float) -> list[str]:
    """Terms of which a passage needs at least one to reach `min_similarity` with any template.

    A cosine is at most the norm of the template's weights on the terms that the passage has too. So each template
    spares terms while their norm stays below `min_similarity`, and all its others are keys. Short and widely used terms
    are spared first, being the likeliest in ordinary text; no order can lose a match.
    """
    in_order = Window.partitionBy("license", "template").orderBy(
        length("term") * col("idf"), "term"
    )
    norms = weights.withColumn("norm", sqrt(F.sum(col("w") ** 2).over(in_order)))
    # A similarity just below the limit may be rounded up to it.
    keys = norms.filter(col("norm") >= min_similarity - 10**-_DECIMALS)
    return sorted(row.term for row in keys.select("term").distinct().collect())


def _extract_terms(text: Column) -> Column:
    """The words and pairs of words, without copyright holders."""

    def with_pairs(words: Column) -> Column:
        pairs = transform(
            words, lambda word, at: concat(word, lit(" "), get(words, at + 1))
        )
        return concat(words, array_compact(pairs))

    words = regexp_extract_all(
        lower(regexp_replace(text, _COPYRIGHT_HOLDER_PATTERN, "")),
        lit(_TERM_PATTERN),
        0,
    )
    # As a function's argument the words are extracted once, and not again for each pair.
    return transform(array(words), with_pairs)[0]


def _term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """`keys`, `term` and its damped frequency `tf`."""
    terms = texts.select(*keys, explode(_extract_terms(col("text"))).alias("term"))
    return terms.groupBy(*keys, "term").agg((1 + log(count("*"))).alias("tf"))


def _template_weights(templates: DataFrame) -> DataFrame:
    """Per `license`, `template` and `term`: its `idf` among the licences and its normalised weight `w`."""
    templates = (
        templates.select("license", "text")
        .dropna()
        .distinct()
        .withColumn("template", xxhash64("text"))
    )
    n_licenses = templates.select("license").distinct().count()
    terms = _term_frequencies(templates, "license", "template")
    n_using = size(collect_set("license").over(Window.partitionBy("term")))
    terms = terms.withColumn(
        "idf", 1 + log((1 + n_licenses) / (1 + n_using))
    ).withColumn("w", expr("tf * idf"))
    norm = sqrt(F.sum(col("w") ** 2).over(Window.partitionBy("license", "template")))
    return stored(terms.withColumn("w", col("w") / norm))


def _build_template_index(weights: DataFrame) -> DataFrame:
    """Per `term`: its `idf`, and `postings` of the templates' weights."""
    postings = collect_list(struct("license", "template", "w")).alias("postings")
    return stored(weights.groupBy("term", "idf").agg(postings))


def _best_matches(
    passages: DataFrame, index: DataFrame, min_similarity: float
) -> DataFrame:
    """`file` and `own`, its best match. A header that many files share is compared only once.

    Terms that no template has count with the least weight, so a similarity does not depend on the rest of the corpus.
    """
    passages = stored(passages.withColumn("passage", unhex(md5("text"))))
    # Once the rows are grouped by passage, none of the sums below needs another shuffle.
    terms = _term_frequencies(
        passages.groupBy("passage").agg(first("text").alias("text")), "passage"
    )
    terms = terms.join(broadcast_if_small(index), "term", "left")
    weight = (col("tf") * coalesce("idf", lit(1.0))).alias("weight")
    met = terms.select(
        "passage", weight, posexplode_outer("postings").alias("place", "posting")
    )
    # Rounding keeps ties from depending on the order of the sums.
    products = met.groupBy("passage", "posting.license", "posting.template").agg(
        F.round(-F.sum(expr("weight * coalesce(posting.w, 0)")), 9).alias("shortfall"),
        F.sum(expr("if(place > 0, 0, weight * weight)")).alias("squares"),
    )
    best = products.groupBy("passage").agg(
        F.min(struct("shortfall", "license")).alias("best"),
        F.round(-F.min("shortfall") / sqrt(F.sum("squares")), _DECIMALS).alias(
            "similarity"
        ),
    )
    best = best.select("passage", "best.*", "similarity").filter("license IS NOT NULL")
    found = passages.join(
        stored(best.filter(col("similarity") >= min_similarity)), "passage"
    )
    return found.groupBy("file").agg(
        F.min(struct("shortfall", "license", "file.path", "similarity")).alias("own")
    )


def _directory_of(file: Column) -> Column:
    names = F.filter(split(file["path"], "/"), lambda name: ~name.isin("", "."))
    folders = F.slice(names, 1, size(names) - 1)
    return when(
        size(names) > 0, struct(file["repo"].alias("repo"), folders.alias("folders"))
    )


def _resolve_inherited_licenses(directories: DataFrame, stated: DataFrame) -> DataFrame:
    """For each `directory` at or below one with a recognised licence file, the match of the deepest such file."""
    license_files = stated.filter(col("file.path").rlike(_LICENSE_FILE_PATTERN))
    declared = license_files.groupBy(_directory_of(col("file")).alias("ancestor")).agg(
        F.min("own").alias("match")
    )
    depths = directories.withColumn(
        "depth", explode(sequence(lit(0), size("directory.folders")))
    )
    ancestor = struct(
        "directory.repo", F.slice("directory.folders", 1, col("depth")).alias("folders")
    )
    reached = depths.withColumn("ancestor", ancestor).join(stored(declared), "ancestor")
    return reached.groupBy("directory").agg(max_by("match", "depth").alias("inherited"))
