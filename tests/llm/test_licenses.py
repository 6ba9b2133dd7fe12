from __future__ import annotations

from importlib.resources import files
from textwrap import fill, indent

from starloom.llm import licenses, queries
from starloom.llm.known_licenses import RIGHTS_RESERVED, LICENSE_TEXTS
from tests.llm.support import make_edge_case_documents, table_rows, write_corpus
from tests.support import executed_plan, for_each_folder, create_df, collect_rows

NOTICES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": RIGHTS_RESERVED,
}
MIT = LICENSE_TEXTS["MIT"]
BSD_2 = LICENSE_TEXTS["BSD-2-Clause"]
BSD_3 = LICENSE_TEXTS["BSD-3-Clause"]
# (text, expected licenses, whether the whole document is a license). The copyright holders are fictional.
CASES = [
    (f"MIT License\r\n\r\nCopyright (c) 2020 Ann Example\r\n\r\n{MIT}\n", "MIT", True),
    (
        indent(
            fill(
                MIT.upper().replace("SUBLICENSE", "sub-licence").replace(" AND ", " & ")
            ),
            " * ",
        ),
        "MIT",
        True,
    ),
    (
        "© 1999 Example Ltd\nAll rights reserved.\n" + BSD_2.replace("\n2.", "\n(b)"),
        "BSD-2-Clause",
        True,
    ),
    (
        BSD_3.replace("HOLDER OR", "\nOWNER OR").replace("above copy", "above\ncopy"),
        "BSD-3-Clause",
        True,
    ),
    (f"Some words before.\n \n{LICENSE_TEXTS['ISC']}\n\nAnd some after.", "ISC", False),
    (
        "// SPDX-License-Identifier: MPL-2.0\n"
        + "code\n" * 20_000
        + "licenced under CC0",
        "CC0-1.0,MPL-2.0",
        False,
    ),
    (LICENSE_TEXTS["MIT"].replace("free of charge", "for a fee"), "", False),
    (LICENSE_TEXTS["ISC"] + " Not for commercial use.", "", False),
    ("This is not released under the MIT License.", "", False),
    ("Copyright 2020 Ann Example", "", False),
]


def test_matches_reformatted_licenses_but_not_modified_ones(
    spark, sample_dir, empty_corpus, tmp_path
):
    def expected_row(doc_id, text):
        declared = ",".join(
            sorted(
                {NOTICES[line] for line in (text or "").split("\n") if line in NOTICES}
            )
        )
        declared, is_full_text = {case[0]: case[1:] for case in CASES}.get(
            text, (declared, False)
        )
        return (
            doc_id,
            len(declared.split(",")) if declared else 0,
            declared,
            is_full_text,
        )

    def check(session, folder):
        findings = [
            expected_row(doc_id, text)
            for doc_id, text, _ in table_rows(folder, "documents")
        ]
        assert collect_rows(queries.license_findings(session, folder)) == collect_rows(
            findings
        )

    license_corpus = write_corpus(
        tmp_path, documents=make_edge_case_documents(case[0] for case in CASES)
    )
    for_each_folder(spark, [sample_dir, empty_corpus, license_corpus], check)


def test_long_licenses_match_as_whole_documents(spark):
    names = [
        "Apache-2.0",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-3.0",
        "MPL-2.0",
        "CC0-1.0",
        "CC-BY-4.0",
        "CC-BY-SA-4.0",
    ]
    texts = {
        name: (files("starloom.llm") / f"license_texts/{name}.txt").read_text(
            encoding="utf-8"
        )
        for name in names
    }
    apache = texts["Apache-2.0"]
    # The copyright holder and the modified license are fictional.
    cases = [
        *((name, indent(text, "# ")) for name, text in texts.items()),
        (
            "Apache-2.0",
            apache.replace("[yyyy] [name of copyright owner]", "2020 Ann Example"),
        ),
        ("Apache-2.0", apache.partition("APPENDIX")[0]),
        (None, apache.replace("royalty-free", "paid")),
    ]
    docs = create_df(
        spark, "doc_id bigint, text string", enumerate(text for _, text in cases)
    )
    matches = licenses.find_licenses(docs).filter("scope = 'document'").drop("scope")
    assert collect_rows(matches) == collect_rows(
        (doc_id, name) for doc_id, (name, _) in enumerate(cases) if name
    )


def test_custom_catalog_is_joined_without_python_udfs(spark, spread_out):
    catalog_rows = [("Own", "Do as you please."), ("Blank", "--"), ("No", None)]
    catalog = create_df(spark, "license string, text string", catalog_rows)
    docs = create_df(
        spark,
        "doc_id bigint, text string",
        [(1, "DO AS YOU\nPLEASE!"), (2, ""), (3, "Licensed under MIT")],
    )
    matches = licenses.find_licenses(docs, catalog)
    assert collect_rows(matches) == collect_rows(
        [(1, "Own", "document")]
    ) and "Python" not in executed_plan(matches)
