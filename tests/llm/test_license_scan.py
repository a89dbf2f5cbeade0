import math

import pytest

from kinreach.llm.license_scan import scan_licenses
from kinreach.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    APACHE_NOTICE,
    FULL_TEXTS,
    ISC,
    MIT,
    LICENSE_NAMES,
)
from tests.llm.corpora import LONG_ROW, prose, with_extra_columns
from tests.support import assert_same_rows, make_df

FILES_SCHEMA = "doc_id long, path string, text string"
SAMPLE_CODE = "\n\ndef add(a, b):\n    return a + b\n"


def to_comment_block(text: str) -> str:
    lines = [
        "Copyright (c) 2021 Made Up Ltd. All rights reserved.",
        "",
        *text.split("\n"),
    ]
    return "\n".join(f"# {line}" for line in lines)


def test_detects_license_from_headers_spdx_tags_and_notices(spark):
    cases = [
        (license_id, to_comment_block(text) + SAMPLE_CODE)
        for license_id, text in FULL_TEXTS
    ]
    cases += [
        (license_id, f"// SPDX-License-Identifier: {license_id}{SAMPLE_CODE}")
        for license_id, _ in LICENSE_NAMES
    ]
    cases += [
        (license_id, f"{prose(1, 50)}\nThis work is licensed under {name}.\n")
        for license_id, name in LICENSE_NAMES
    ]
    cases += [
        ("MIT", f"{LONG_ROW[1]}\nReleased under the MIT licence."),
        (ALL_RIGHTS_RESERVED, "Copyright 2020 Somebody. All rights reserved."),
        (
            None,
            "They lost their driving license last year and asked for permission to take the bus.",
        ),
        (None, SAMPLE_CODE),
        (None, ""),
        (None, None),
    ]
    files = make_df(
        spark,
        FILES_SCHEMA,
        [(doc_id, f"repo/{doc_id}.py", text) for doc_id, (_, text) in enumerate(cases)],
    )
    result = scan_licenses(
        with_extra_columns(files, "license", "file", "match")
    ).select("doc_id", "license")
    assert dict(result.collect()) == dict(
        enumerate(license_id for license_id, _ in cases)
    )


def test_files_inherit_from_nearest_directory_with_license_file(spark):
    cases = [
        ("a/LICENSE", MIT, "MIT", "license_file", "a/LICENSE"),
        ("a/main.py", SAMPLE_CODE, "MIT", "inherited", "a/LICENSE"),
        ("a/main.py", SAMPLE_CODE, "MIT", "inherited", "a/LICENSE"),
        ("a/x/y/z/license.py", None, "MIT", "inherited", "a/LICENSE"),
        (
            "a/own.py",
            to_comment_block(APACHE_NOTICE) + SAMPLE_CODE,
            "Apache-2.0",
            "header",
            "a/own.py",
        ),
        (
            "a/reserved.py",
            to_comment_block("") + SAMPLE_CODE,
            "MIT",
            "inherited",
            "a/LICENSE",
        ),
        ("a/lib/COPYING.txt", ISC, "ISC", "license_file", "a/lib/COPYING.txt"),
        ("a/lib/LICENSE", ISC, "ISC", "license_file", "a/lib/LICENSE"),
        ("a/lib/deep/er.py", SAMPLE_CODE, "ISC", "inherited", "a/lib/COPYING.txt"),
        ("a/library/other.py", SAMPLE_CODE, "MIT", "inherited", "a/LICENSE"),
        (
            "a/closed/LICENSE.md",
            "Ask us first.",
            "NOASSERTION",
            "license_file",
            "a/closed/LICENSE.md",
        ),
        (
            "a/closed/code.py",
            SAMPLE_CODE,
            "NOASSERTION",
            "inherited",
            "a/closed/LICENSE.md",
        ),
        ("b/main.py", SAMPLE_CODE, None, None, None),
        ("", SAMPLE_CODE, None, None, None),
        (None, SAMPLE_CODE, None, None, None),
        (None, MIT, "MIT", "header", None),
    ]
    result = scan_licenses(
        make_df(spark, FILES_SCHEMA, [(None, path, text) for path, text, *_ in cases])
    )
    assert_same_rows(
        result.select("path", "license", "origin", "license_path"),
        [(c[0], *c[2:]) for c in cases],
    )


def test_cosine_similarity_uses_tf_idf_vectors(spark):
    templates = make_df(
        spark,
        "license string, text string",
        [("A", "license alpha"), ("B", "license beta")],
    )
    result = scan_licenses(
        make_df(spark, FILES_SCHEMA, [(1, "r/f", "license alpha now")]), templates
    ).first()
    # "license" and the two out-of-vocabulary terms have weight 1; "alpha" and "license alpha" occur in one of two licenses.
    dot_product = 1 + 2 * (1 + math.log(3 / 2)) ** 2
    assert (result.license, result.cosine) == (
        "A",
        pytest.approx(
            dot_product / math.sqrt(dot_product * (dot_product + 2)), abs=1e-6
        ),
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_df(spark, FILES_SCHEMA, [])).collect() == []
