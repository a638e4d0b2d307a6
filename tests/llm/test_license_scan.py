"""Tests for license scanning. All repositories and copyright holders are fictional."""

import math
import random
import re
import textwrap
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import lit

from gaugeflow.llm.license_scan import scan_licenses
from gaugeflow.llm.license_templates import TEMPLATES, standard_templates
from tests.llm.support import generate_text

LICENSE_TEXTS = dict(reversed(TEMPLATES))


def make_files_df(spark, rows):
    files_df = spark.createDataFrame(
        rows, "doc_id long, repo string, path string, text string"
    )
    return files_df.withColumns(
        dict.fromkeys(("license", "file", "directory", "own", "term"), lit("extra"))
    )


def to_block_comment(notice):
    header = f"Copyright (c) 2019 Example Widgets\nAll rights reserved.\n\n{notice}"
    return f"/*\n{textwrap.indent(header, ' * ')}\n */"


def test_files_use_own_notice_or_inherit_from_nearest_license_file(spark):
    cases = [
        (
            "r",
            "LICENSE",
            f"Copyright 2020 Example Widgets\n\n{LICENSE_TEXTS['MIT']}",
            "MIT",
            "LICENSE",
        ),
        ("r", "a/b/c/deep.py", "print(1)", "MIT", "LICENSE"),
        (
            "r",
            "vendor/COPYING.txt",
            LICENSE_TEXTS["GPL-2.0"],
            "GPL-2.0",
            "vendor/COPYING.txt",
        ),
        ("r", "vendor/x/y.c", None, "GPL-2.0", "vendor/COPYING.txt"),
        ("r", "./vendor//z.c", "", "GPL-2.0", "vendor/COPYING.txt"),
        (
            "r",
            "vendored/z.c",
            "You need a license to drive, and permission to park.",
            "MIT",
            "LICENSE",
        ),
        (
            "r",
            "vendor/own.c",
            to_block_comment(LICENSE_TEXTS["Apache-2.0"]) + generate_text(1, 900),
            "Apache-2.0",
            "vendor/own.c",
        ),
        (
            "r",
            "b/two.c",
            to_block_comment(LICENSE_TEXTS["BSD-2-Clause"]),
            "BSD-2-Clause",
            "b/two.c",
        ),
        (
            "r",
            "b/three.c",
            to_block_comment(LICENSE_TEXTS["BSD-3-Clause"]),
            "BSD-3-Clause",
            "b/three.c",
        ),
        (
            "r",
            "b/license.py",
            "# SPDX-License-Identifier: LGPL-2.1",
            "LGPL-2.1",
            "b/license.py",
        ),
        ("r", "b/LICENSE.md", "Ask us about the license.", "MIT", "LICENSE"),
        ("r", None, "nothing", None, None),
        ("s", "a/b.txt", "nothing", None, None),
        (
            "s",
            "long.txt",
            generate_text(2, 100_000) + ".\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "long.txt",
        ),
        (None, "LICENSE-B", "Released under the MIT License.", "MIT", "LICENSE-B"),
        (None, "LICENSE-A", "Released under the MIT License.", "MIT", "LICENSE-A"),
        (None, "x/y", "nothing", "MIT", "LICENSE-A"),
    ]
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    files_df = make_files_df(
        spark, [(doc_id, *case[:3]) for doc_id, case in cases_with_ids]
    )
    results = scan_licenses(files_df, standard_templates(spark)).collect()
    assert Counter(
        (row.doc_id, row.license, row.license_path) for row in results
    ) == Counter((doc_id, *case[3:]) for doc_id, case in cases_with_ids)
    for row in results:
        assert row.origin == (
            row.license and ("own" if row.path == row.license_path else "inherited")
        )


def test_similarity_matches_tf_idf_cosine_similarity(spark):
    templates = {
        "A": "free license for all for ever",
        "B": "paid license for some",
        "C": "no license",
    }
    texts = ["free license for some for all", "a paid license", "no no no license here"]

    def count_terms(text):
        words = re.findall("[a-z]+", text)
        return Counter([*words, *pairwise(words)])

    doc_frequencies = Counter(
        term for text in templates.values() for term in count_terms(text)
    )

    def vectorize(text):
        idf = {term: 1 + math.log(4 / (1 + n)) for term, n in doc_frequencies.items()}
        weights = {
            term: (1 + math.log(n)) * idf.get(term, 1)
            for term, n in count_terms(text).items()
        }
        return Counter(
            {
                term: weight / math.hypot(*weights.values())
                for term, weight in weights.items()
            }
        )

    def cosine_similarity(left, right):
        return sum(
            weight * vectorize(right)[term] for term, weight in vectorize(left).items()
        )

    files_df = make_files_df(
        spark,
        [(doc_id, "r", f"{doc_id}.txt", text) for doc_id, text in enumerate(texts)],
    )
    templates_df = spark.createDataFrame(
        templates.items(), "license string, text string"
    )
    for row in scan_licenses(files_df, templates_df, 0.1).collect():
        similarity, name = max(
            (cosine_similarity(texts[row.doc_id], template), name)
            for name, template in templates.items()
        )
        assert (row.license, row.similarity) == (
            name,
            pytest.approx(similarity, abs=1e-6),
        )


def test_detects_notices_without_license_keywords(spark):
    cases = {
        "LICENSE": (LICENSE_TEXTS["MIT"], "MIT", "own"),
        "a.txt": ("Distributed under CC BY-NC 4.0.", "CC-BY-NC-4.0", "own"),
        "b.txt": (
            f"{generate_text(1, 50)}. Text is available under CC BY-SA 4.0.",
            "CC-BY-SA-4.0",
            "own",
        ),
        "c.txt": ("Released\nunder CC BY-NC 4.0.", "CC-BY-NC-4.0", "own"),
        "d.txt": ("All rights\nreserved.", "proprietary", "own"),
        "e.txt": (
            "Copyright 2020 Example Widgets! All rights reserved",
            "proprietary",
            "own",
        ),
        "f.txt": (
            "All rights reservedCopyright 2020 Example Widgets",
            "proprietary",
            "own",
        ),
        "data/LICENSE": ("CC0 1.0 Universal", "CC0-1.0", "own"),
        "data/rows.csv": ("1,2", "CC0-1.0", "inherited"),
    }
    files_df = make_files_df(
        spark,
        [
            (doc_id, "r", path, case[0])
            for doc_id, (path, case) in enumerate(cases.items())
        ],
    )
    results = scan_licenses(files_df, standard_templates(spark)).collect()
    assert {row.path: (row.license, row.origin) for row in results} == {
        path: case[1:] for path, case in cases.items()
    }


@pytest.mark.parametrize("min_similarity", [0.3, 0.7])
def test_license_scan_matches_brute_force(spark, min_similarity):
    def tokenize(text):
        return re.findall(r"[a-z]+|[0-9]+(?:\.[0-9]+)?", text.lower())

    def count_terms(text):
        return Counter([*tokenize(text), *pairwise(tokenize(text))])

    doc_frequencies = Counter(
        term
        for _, term in {
            (name, term) for name, text in TEMPLATES for term in count_terms(text)
        }
    )
    idf = {
        term: 1 + math.log((1 + len(LICENSE_TEXTS)) / (1 + n))
        for term, n in doc_frequencies.items()
    }

    def vectorize(text):
        weights = {
            term: (1 + math.log(n)) * idf.get(term, 1)
            for term, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    rng = random.Random(0)
    template_vectors = [vectorize(text) for _, text in TEMPLATES]
    sample_rates = (0.4, 0.6, 0.7, 0.8, 0.9)
    texts = [
        " ".join(word for word in tokenize(text) if rng.random() < rate)
        for _, text in TEMPLATES
        for rate in sample_rates
    ]
    max_similarities = [
        max(
            sum(
                weight * template_vector.get(term, 0)
                for term, weight in doc_vector.items()
            )
            for template_vector in template_vectors
        )
        for doc_vector in map(vectorize, texts)
    ]
    files_df = make_files_df(
        spark,
        [(doc_id, "r", f"{doc_id}.txt", text) for doc_id, text in enumerate(texts)],
    )
    results = (
        scan_licenses(files_df, standard_templates(spark), min_similarity)
        .filter("license IS NOT NULL")
        .collect()
    )
    expected = {
        doc_id: similarity
        for doc_id, similarity in enumerate(max_similarities)
        if round(similarity, 6) >= min_similarity
    }
    assert {row.doc_id: row.similarity for row in results} == pytest.approx(
        expected, abs=1e-6
    )


def test_handles_empty_tables(spark):
    assert scan_licenses(make_files_df(spark, []), standard_templates(spark)).isEmpty()
    unmatched_df = scan_licenses(
        make_files_df(spark, [(1, "r", "LICENSE", LICENSE_TEXTS["MIT"])]),
        standard_templates(spark).limit(0),
    )
    assert [row.license for row in unmatched_df.collect()] == [None]
