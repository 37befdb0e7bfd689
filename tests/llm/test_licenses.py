"""Test license scanning on a synthetic file tree, and its cosine similarities against a pure-Python reference."""

import math
import random
import re
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.llm.license_templates import HEADINGS, TEMPLATES, get_template_rows
from tallyhouse.llm.licenses import scan_licenses
from tests.llm.support import make_df_with_clashing_columns, random_text
from tests.support import rows_of

FILES_SCHEMA = "doc_id long, path string, text string"


def make_license_header(text: str, comment_prefix: str) -> str:
    return "".join(
        f"{comment_prefix} {line}\n"
        for line in f"Copyright 2020 Ada Example\n\n{text}".splitlines()
    )


def test_files_use_declared_or_nearest_inherited_license(
    spark, nothing_is_small, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer: DataFrameWriter, path: str, **options) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    filler = random_text(random.Random(1), 40_000)
    bsd = TEMPLATES["BSD-3-Clause"][-1]
    file_tree = {
        "app/LICENSE": (
            f"Copyright (c) 2020 Ada Example\n\n{TEMPLATES['MIT'][-1]}",
            "MIT",
            "license_file",
        ),
        "app/deep/er/main.py": ("print(1)", "MIT", "app/LICENSE"),
        "./app//license.py": (None, "MIT", "app/LICENSE"),
        "app/note.txt": (
            "Renew your fishing license at the town hall before May.",
            "MIT",
            "app/LICENSE",
        ),
        "app/tool.sh": (
            make_license_header(TEMPLATES["GPL-2.0"][-1], "#") + "ls",
            "GPL-2.0",
            "header",
        ),
        "app/Tool.java": (
            f"/*\n{make_license_header(TEMPLATES['Apache-2.0'][-1], ' *')} */",
            "Apache-2.0",
            "header",
        ),
        "app/tag.c": (
            "// SPDX-License-Identifier: MPL-2.0\nint x;",
            "MPL-2.0",
            "header",
        ),
        "app/book.md": (
            f"{filler}\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "header",
        ),
        "app/gnu/COPYING": (
            f"{HEADINGS['GPL-3.0']}\n\n{filler}",
            "GPL-3.0",
            "license_file",
        ),
        "app/gnu/src/a.c": ("", "GPL-3.0", "app/gnu/COPYING"),
        "app/gnuish/a.c": ("", "MIT", "app/LICENSE"),
        "app/odd/licence.txt": ("Ask us first.", "NOASSERTION", "license_file"),
        "app/odd/b.c": ("", "NOASSERTION", "app/odd/licence.txt"),
        "dual/LICENSE-ISC": (TEMPLATES["ISC"][-1], "ISC", "license_file"),
        "dual/LICENSE-BSD": (
            f"All rights reserved.\n\n{bsd}",
            "BSD-3-Clause",
            "license_file",
        ),
        "dual/c.c": ("", "BSD-3-Clause", "dual/LICENSE-BSD"),
        "loose.c": (filler, None, None),
        None: ("no path", None, None),
    }
    rows = [(None, path, text) for path, (text, *_) in file_tree.items()]
    results = scan_licenses(
        make_df_with_clashing_columns(spark, rows + rows[:2], FILES_SCHEMA)
    ).collect()
    assert len(results) == len(file_tree) + 2
    actual = {
        row.path: (
            row.license,
            row.stated_in if row.origin == "inherited" else row.origin,
        )
        for row in results
    }
    assert actual == {
        path: tuple(expected) for path, (_, *expected) in file_tree.items()
    }
    assert plans and not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", "".join(plans)
    )


def test_templates_match_themselves_and_root_license_is_inherited(spark):
    rows = [
        (doc_id, f"{doc_id}/LICENSE", text)
        for doc_id, (_, text) in enumerate(get_template_rows())
    ]
    rows += [(-2, "LICENSE", "ISC License"), (-1, "a/b", "")]
    actual = rows_of(
        scan_licenses(make_df_with_clashing_columns(spark, rows, FILES_SCHEMA)),
        "doc_id",
        "license",
        "similarity",
    )
    expected_licenses = ["ISC", "ISC", *(name for name, _ in get_template_rows())]
    assert actual == [
        (doc_id, name, pytest.approx(1))
        for doc_id, name in enumerate(expected_licenses, -2)
    ]


def test_similarity_matches_tf_idf_cosine(spark):
    templates = {"red": "license to paint things red red"} | dict.fromkeys(
        ["blue", "azure"], "license to paint blue"
    )
    notices = [
        "a license to paint red",
        "license to paint blue blue",
        "license unheard of",
    ]

    def count_terms(text: str) -> Counter:
        return Counter([*text.split(), *pairwise(text.split())])

    def vectorize(text: str) -> dict:
        doc_freqs = Counter(
            term for template in templates.values() for term in count_terms(template)
        )
        idf = {
            term: math.log1p(len(templates) / count)
            for term, count in doc_freqs.items()
        }
        weights = {
            term: (1 + math.log(count)) * idf.get(term, 1)
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def cosine_similarity(notice: str, name: str) -> float:
        return sum(
            weight * vectorize(templates[name]).get(term, 0)
            for term, weight in vectorize(notice).items()
        )

    files_df = make_df_with_clashing_columns(
        spark,
        [(doc_id, "f", text) for doc_id, text in enumerate(notices)],
        FILES_SCHEMA,
    )
    result_df = scan_licenses(
        files_df,
        make_df_with_clashing_columns(
            spark, templates.items(), "license string, text string"
        ),
        min_similarity=0.3,
    )
    assert rows_of(result_df, "doc_id", "license", "similarity") == [
        (0, "red", pytest.approx(cosine_similarity(notices[0], "red"))),
        (1, "azure", pytest.approx(cosine_similarity(notices[1], "azure"))),
        (2, None, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        scan_licenses(make_df_with_clashing_columns(spark, [], FILES_SCHEMA)).count()
        == 0
    )
