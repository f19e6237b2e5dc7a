"""All projects and copyright holders in these tests are fictional."""

import math
import re
import textwrap
from collections import Counter

from fangrid.llm import license_templates as wording
from fangrid.llm.licenses import match_best_templates, scan_licenses
from tests.helpers import assert_same_rows, create_dataframe
from tests.llm.corpora import table

FILES_SCHEMA = "doc_id bigint, path string, text string"
LINE_ENDINGS = ("\n", "\r\n")


def make_source_with_header(text: str, comment_prefix: str) -> str:
    return (
        textwrap.indent(
            f"Copyright (c) 2019 Quill Nobody\n{textwrap.fill(text, 60)}",
            comment_prefix,
        )
        + "\nx = 1\n"
    )


def test_detects_headers_license_files_and_inherited_licenses(spark):
    mit = f"MIT License\n\nCopyright (c) 2021 Quill Nobody\n\n{wording.MIT_GRANT}\n{wording.MIT_DISCLAIMER}"
    bsd = f"Copyright 2001 Nobody Ltd.\nAll rights reserved.\n\n{wording.BSD_GRANT}\n%s\n{wording.BSD_DISCLAIMER}"
    gpl = wording.GNU_NOTICE_FORMATS[1].format("GNU General Public License", "2")
    cases = [
        ("app/LICENSE.md", mit, "MIT", "license_file", "app/LICENSE.md"),
        ("app/COPYING", "Ask first.", "NOASSERTION", "license_file", "app/COPYING"),
        (
            "app/a.py",
            "print('a driving license')",
            "MIT",
            "inherited",
            "app/LICENSE.md",
        ),
        (
            "app/a.py",
            "print('a driving license')",
            "MIT",
            "inherited",
            "app/LICENSE.md",
        ),
        ("/app//deep/er/b.py", None, "MIT", "inherited", "app/LICENSE.md"),
        ("app/license_check.py", "", "MIT", "inherited", "app/LICENSE.md"),
        (
            "app/c.java",
            make_source_with_header(wording.APACHE_HEADER, " * "),
            "Apache-2.0",
            "header",
            "app/c.java",
        ),
        (
            "app/d.sh",
            make_source_with_header(gpl, "# "),
            "GPL-2.0",
            "header",
            "app/d.sh",
        ),
        (
            "app/e.c",
            "// SPDX-License-Identifier: LGPL-2.1\nint x;",
            "LGPL-2.1",
            "header",
            "app/e.c",
        ),
        (
            "app/f.txt",
            "prose\n" * 100_000 + "Licensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "header",
            "app/f.txt",
        ),
        (
            "app/two/LICENCE",
            bsd % "",
            "BSD-2-Clause",
            "license_file",
            "app/two/LICENCE",
        ),
        (
            "app/lib/COPYING",
            bsd % wording.BSD_THIRD_CLAUSE,
            "BSD-3-Clause",
            "license_file",
            "app/lib/COPYING",
        ),
        ("app/lib/x/g.c", "", "BSD-3-Clause", "inherited", "app/lib/COPYING"),
        (
            "app/lib/own/LICENSE",
            None,
            "NOASSERTION",
            "license_file",
            "app/lib/own/LICENSE",
        ),
        ("app/lib/own/h.c", "", "NOASSERTION", "inherited", "app/lib/own/LICENSE"),
        ("application/i.py", "", None, None, None),
        ("", "", None, None, None),
        (None, "Released under the MIT License.", "MIT", "header", None),
        (None, None, None, None, None),
    ]
    result_df = scan_licenses(
        table(spark, [(None, path, text) for path, text, *_ in cases], FILES_SCHEMA)
    )
    assert_same_rows(
        result_df.drop("doc_id", "similarity"),
        [(path, *expected) for path, _, *expected in cases],
    )


def test_matches_unindented_wrapped_notices_as_one_passage(spark):
    def format_notice(*paragraphs: str) -> str:
        return "Copyright (c) 2019 Quill Nobody\n" + "\n\n".join(
            textwrap.fill(text, 60) for text in paragraphs
        )

    clauses = ["All rights reserved.", *re.split(r"(?=[12]\. )", wording.BSD_GRANT)]
    notices = [
        ("MIT", wording.MIT_GRANT.strip()),
        ("MIT", format_notice(wording.MIT_GRANT, wording.MIT_DISCLAIMER)),
        ("BSD-2-Clause", format_notice(*clauses, wording.BSD_DISCLAIMER)),
        (
            "BSD-3-Clause",
            format_notice(*clauses, wording.BSD_THIRD_CLAUSE, wording.BSD_DISCLAIMER),
        ),
    ]
    code = "\n".join(f"total = add(total, {number})" for number in range(300))
    layouts = [
        "%s",
        f'"""%s"""\n{code}',
        f"<!--\n%s\n-->\n{code}",
        f"{code}\n%s\n{code}",
    ]
    cases = [
        (name, (layout % text).replace("\n", eol))
        for name, text in notices
        for layout in layouts
        for eol in LINE_ENDINGS
    ]
    files = [
        (doc_id, f"app/{doc_id}.txt", text) for doc_id, (_, text) in enumerate(cases)
    ]
    result_df = scan_licenses(
        table(
            spark, [*files, (None, "app/LICENSE", wording.APACHE_HEADER)], FILES_SCHEMA
        )
    )
    expected = [(doc_id, name, "header") for doc_id, (name, _) in enumerate(cases)]
    assert_same_rows(
        result_df.filter("doc_id IS NOT NULL").select("doc_id", "license", "origin"),
        expected,
    )


def test_matches_custom_template_without_license_keywords(spark):
    grant = "If we meet some day, you can buy me a tea."
    templates_df = create_dataframe(
        spark, [("Teaware", grant)], "license string, text string"
    )
    files_df = table(
        spark,
        [(1, "a.py", f"# {grant}\nx = y"), (2, "b.py", "# Some day.")],
        FILES_SCHEMA,
    )
    assert_same_rows(
        scan_licenses(files_df, templates_df, 1.0).select("doc_id", "license"),
        [(1, "Teaware"), (2, None)],
    )


def test_similarity_matches_tfidf_cosine_and_ties_break_by_name(spark):
    templates = {
        "b": "use it freely",
        "a": "use it freely",
        "c": "never use it and never copy it",
    }
    passages = ["please use it freely", "never ever copy it", "unrelated"]

    def count_terms(text: str) -> Counter:
        return Counter([*text.split(), *zip(text.split(), text.split()[1:])])

    def compute_tfidf(text: str) -> dict:
        doc_freqs = Counter(
            term for template in templates.values() for term in count_terms(template)
        )
        idf = {
            term: math.log(4 / (1 + doc_freqs[term])) + 1 for term in count_terms(text)
        }
        weights = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def cosine_similarity(a: str, b: str) -> float:
        return sum(
            weight * compute_tfidf(b).get(term, 0)
            for term, weight in compute_tfidf(a).items()
        )

    result_df = match_best_templates(
        create_dataframe(spark, enumerate(passages), "passage int, text string"),
        create_dataframe(
            spark, [*templates.items(), ("d", None)], "license string, text string"
        ),
    )
    expected = [
        (i, name, cosine_similarity(passages[i], templates[name]))
        for i, name in enumerate("ac")
    ]
    assert_same_rows(result_df.select("passage", "license", "similarity"), expected)


def test_empty_input_returns_no_licenses(spark):
    assert scan_licenses(table(spark, [], FILES_SCHEMA)).collect() == []
