"""Tests for licence matching and inheritance on a synthetic file tree."""

import math
import textwrap
from string import ascii_uppercase

import pyarrow as pa
import pytest

from tests.llm.support import read_corpus_table, with_colliding_columns
from tests.support import columns, collect_sorted_rows
from tillhouse.llm.licence_templates import ALL_RIGHTS_RESERVED, default_templates
from tillhouse.llm.licences import UNRECOGNISED, scan_licences

LICENCE_TEXTS = dict(reversed(list(default_templates())))
DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED.'


def make_files(spark, *rows):
    paths, texts = (pa.array([row[i] for row in rows], pa.string()) for i in range(2))
    return spark.createDataFrame(pa.table({"path": paths, "text": texts}))


def format_as_comment(text, width=6):
    words = text.split()
    return "".join(
        f"# {' '.join(words[i : i + width])}\n" for i in range(0, len(words), width)
    )


def test_files_use_declared_licence_or_inherit_from_nearest_ancestor(
    spark, either_join
):
    header = format_as_comment(
        f"Copyright 2020 Nobody. All rights reserved. {LICENCE_TEXTS['BSD-3-Clause']}"
    )
    files = [
        (
            "app/LICENSE",
            f"Copyright (c) Nobody\n\n{LICENCE_TEXTS['MIT']}\n\n{DISCLAIMER}",
            "MIT",
            False,
        ),
        ("app/a/b/deep.py", "print('my driving licence')", "MIT", True),
        ("app/license.py", "pass", "MIT", True),
        ("app/own.py", f"{header}\nimport os\n", "BSD-3-Clause", False),
        ("app/vendor/COPYING.txt", LICENCE_TEXTS["GPL-2.0"], "GPL-2.0", False),
        ("app/vendor/x/lib.c", "int x;", "GPL-2.0", True),
        (
            "app/vendor/y.c",
            "// SPDX-License-Identifier: LGPL-2.1\nint y;",
            "LGPL-2.1",
            False,
        ),
        ("app/vendored/z.c", None, "MIT", True),
        ("app/secret/LICENCE", "Ask us first.", UNRECOGNISED, False),
        ("app/secret/plan.md", "", UNRECOGNISED, True),
        (
            "apple/notes.txt",
            "A story. All rights reserved. The end.",
            ALL_RIGHTS_RESERVED,
            False,
        ),
        ("apple/pie.txt", "No notice.", None, None),
    ]
    actual = collect_sorted_rows(
        scan_licences(make_files(spark, *files)), "path", "licence", "inherited"
    )
    assert actual == sorted(
        (path, licence, inherited) for path, _, licence, inherited in files
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_licence_file_match_ignores_mentioned_and_bundled_licences(spark, line_end):
    clauses = [f"Clause {letter} sets out further terms." for letter in ascii_uppercase]
    title = "    GNU GENERAL PUBLIC LICENSE\n      Version 3, 29 June 2007"
    mention = "Use with the GNU Affero General Public License, version 3."
    wrapped_mention = (
        "Nothing in these house rules prevents buyers from shipping our fonts beside programs\n"
        "licensed under the MIT License,\n"
        "so long as every seat has been paid for and our invoice stays with each installation."
    )
    paragraphs_by_licence = {
        "GPL-3.0": [title, *clauses, mention],
        "BSD-3-Clause": [
            "(c) Nobody",
            LICENCE_TEXTS["BSD-3-Clause"],
            *clauses,
            LICENCE_TEXTS["Apache-2.0"],
        ],
        "MIT": [*clauses * 5, *LICENCE_TEXTS["MIT"].split(": ")],
        UNRECOGNISED: ["House rules", wrapped_mention],
    }
    files = [
        (f"{licence}/LICENSE", "\n\n".join(paragraphs).replace("\n", line_end), licence)
        for licence, paragraphs in paragraphs_by_licence.items()
    ]
    actual = collect_sorted_rows(
        scan_licences(make_files(spark, *files)), "path", "licence"
    )
    assert actual == sorted((path, licence) for path, _, licence in files)


def test_detects_line_wrapped_licence_text_in_non_licence_files(spark):
    code = "".join(f"value{n} = compute{n}(argument{n})\n" for n in range(200))
    delimiters = [('"""', '"""'), ("<!--", "-->"), ("/*", "*/"), ("Some notes.\n", "")]
    files = [
        (
            f"{licence}/{n}",
            f"{start}\n{textwrap.fill(LICENCE_TEXTS[licence], 40)}\n{end}\n{code}",
        )
        for licence in ("0BSD", "BSD-2-Clause", "BSD-3-Clause", "MIT")
        for n, (start, end) in enumerate(delimiters)
    ]
    clauses = LICENCE_TEXTS["BSD-3-Clause"].replace(". ", ".\n\n")
    files.append(("BSD-3-Clause/clauses", f"/*\n{clauses}\n*/\n{code}"))
    files.append(("BSD-3-Clause/document", f"{clauses}\n\n{code}"))
    files.append(
        ("0BSD/commented", format_as_comment(LICENCE_TEXTS["0BSD"], width=1) + code)
    )
    actual = collect_sorted_rows(
        scan_licences(make_files(spark, *files)), "path", "licence"
    )
    assert actual == sorted((path, path.partition("/")[0]) for path, _ in files)


def test_notice_does_not_match_other_licence_versions(spark):
    notice = "This file is distributed under the terms of the Mozilla Public License, version "
    files = [(version, notice + version) for version in ("1.1", "2.0", "7.5")]
    actual = collect_sorted_rows(
        scan_licences(make_files(spark, *files)), "path", "licence"
    )
    assert actual == [("1.1", "MPL-1.1"), ("2.0", "MPL-2.0"), ("7.5", None)]


def test_each_template_matches_its_own_licence(spark):
    files = [
        (f"{name}/{n}/LICENSE", text)
        for n, (name, text) in enumerate(default_templates())
    ]
    for path, licence, similarity in collect_sorted_rows(
        scan_licences(make_files(spark, *files)), "path", "licence", "similarity"
    ):
        assert (licence, similarity) == (path.partition("/")[0], 1.0)


def test_uses_tf_idf_cosine_similarity_and_breaks_ties_by_name(spark):
    templates = columns(
        spark, licence=["B", "A", "C"], text=["red fox", "red fox", "red owl"]
    )
    scanned_df = scan_licences(
        make_files(spark, ("LICENSE", "Red red fox")), templates, min_similarity=0.1
    )
    red_idf = math.log(4 / 3)
    fox_idf = math.log(4 / 2)
    unseen_weight = 0.7
    passage_vec = [(1 + math.log(2)) * red_idf, fox_idf, fox_idf, unseen_weight]
    template_vec = [red_idf, fox_idf, fox_idf, 0]
    dot_product = sum(x * y for x, y in zip(passage_vec, template_vec))
    cosine = dot_product / math.hypot(*passage_vec) / math.hypot(*template_vec)
    assert collect_sorted_rows(scanned_df, "licence", "similarity") == [
        ("A", pytest.approx(cosine))
    ]


def test_handles_edge_case_rows(spark):
    notice = "Released under the ISC License."
    long_text = "# filler\n" * 100_000 + "word " * 100_000 + f"\n{notice}"
    files = [
        (None, None),
        (None, notice),
        ("COPYING", None),
        *[("a", "x"), ("a", long_text)] * 2,
    ]
    scanned_df = scan_licences(
        with_colliding_columns(make_files(spark, *files)).withColumnRenamed(
            "id", "licence"
        )
    )
    assert collect_sorted_rows(
        scanned_df, "path", "licence", "licence_path", "folder"
    ) == [
        (None, None, None, "extra"),
        (None, "ISC", None, "extra"),
        ("COPYING", UNRECOGNISED, "COPYING", "extra"),
        *[("a", "ISC", "a", "extra")] * 2,
        *[("a", UNRECOGNISED, "COPYING", "extra")] * 2,
    ]
    assert scan_licences(make_files(spark)).collect() == []


def test_detects_corpus_notices_without_false_positives(spark, archives):
    licence_by_phrase = {
        "MIT Lic": "MIT",
        "Apache Lic": "Apache-2.0",
        "GNU Gen": "GPL-3.0",
    }
    licence_by_phrase |= {
        "CC BY-NC": "CC-BY-NC-4.0",
        "rights reserved": ALL_RIGHTS_RESERVED,
    }
    docs = collect_sorted_rows(
        read_corpus_table(archives["sample"], "documents"), "doc_id", "text"
    )
    scanned_df = scan_licences(
        make_files(spark, *((str(doc_id), text) for doc_id, text in docs))
    )
    for text, licence in collect_sorted_rows(scanned_df, "text", "licence"):
        assert licence in (
            [name for phrase, name in licence_by_phrase.items() if phrase in text]
            or [None]
        )
