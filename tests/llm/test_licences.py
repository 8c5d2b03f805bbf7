"""Test licence detection across format and spelling variants. Copyright holders are fictional."""

import hashlib
import random
import textwrap

import pytest

from hemicycle.llm import queries
from hemicycle.llm.licence_catalogue import LICENCE_TEXTS
from hemicycle.llm.licences import (
    find_licences,
    read_catalogue,
    scan_licences,
    standard_catalogue,
)
from hemicycle.sources.workspace import create_local_df
from tests.llm.corpus import (
    documents,
    has_native_plan,
    generate_text,
    with_clashing_columns,
)
from tests.support import plain
from tests.support.compare import assert_same_rows, collect_records, rows


def make_equivalent_variants(text: str) -> list[str]:
    """Return variants of a licence text that are equivalent after normalisation."""
    rewrapped = textwrap.fill(text, 37, break_long_words=False)
    respelled = (
        text.replace("icense", "icence")
        .replace(" and ", " & ")
        .replace("https", "http")
    )
    return [
        text.upper().replace("\n", "\r\n"),
        f"Copyright (c) 2031 Jo Doe\nAll rights reserved.\n\n{rewrapped}",
        "/*\n * © Made Up Ltd.\n" + textwrap.indent(rewrapped, " * ") + "\n */",
        respelled.replace('"', "“").replace("COPYRIGHT HOLDER", "COPYRIGHT OWNER"),
        text.replace("\n1. ", "\n  * ")
        .replace("\n2. ", "\n(b) ")
        .replace("NONINF", "NON-INF"),
    ]


def test_detects_variants_of_every_known_licence(spark, capsys):
    cases = [
        (name, text)
        for name, original in LICENCE_TEXTS.items()
        for text in make_equivalent_variants(original)
    ]
    docs = documents(spark, enumerate(text for _, text in cases))
    actual = find_licences(docs, standard_catalogue(spark)).filter("scope = 'document'")
    assert_same_rows(
        actual.select("doc_id", "licence"), enumerate(name for name, _ in cases)
    )
    assert has_native_plan(actual, capsys)


def test_matches_only_complete_text_units(spark):
    filler = generate_text(random.Random(17), 40_000)
    cases = [
        (LICENCE_TEXTS["MIT"].replace("free of charge", "for a fee"), [], False),
        ("It was not released under the MIT License, sadly.", [], False),
        (f"{filler}\nLicenced under CC BY-SA 4.0!\n{filler}", ["CC-BY-SA-4.0"], False),
        (
            f"Intro\n{LICENCE_TEXTS['MPL-2.0']} \n# SPDX-License-Identifier: MIT",
            ["MIT", "MPL-2.0"],
            False,
        ),
        (
            f"The MIT License (MIT)\n\nCopyright 2031 Jo Doe\n{LICENCE_TEXTS['MIT']}",
            ["MIT"],
            True,
        ),
        ("Copyright 2031 Jo Doe", [], False),
        ("\n" * 50_000 + "-" * 50_000, [], False),
        ("", [], False),
        (None, [], False),
    ]
    keyed_cases = [*enumerate(cases), (None, cases[4]), (4, cases[4]), (4, cases[0])]
    docs = with_clashing_columns(
        documents(spark, [(doc_id, case[0]) for doc_id, case in keyed_cases])
    )
    actual = scan_licences(docs, standard_catalogue(spark))
    assert_same_rows(actual, [(doc_id, *case[1:]) for doc_id, case in keyed_cases])


def test_custom_catalogue_and_empty_tables(spark):
    entries = [
        ("A", "Use & share"),
        ("B", "USE AND SHARE."),
        ("C", " - "),
        (None, "x"),
        ("D", None),
    ]
    catalogue = create_local_df(spark, entries * 2, "licence string, text string")
    docs = documents(spark, [(1, "x\n\nuse, and share\ny")])
    digest = hashlib.sha256(b"use and share").hexdigest()
    expected = [(1, name, "line", 2, digest) for name in "AB"]
    assert_same_rows(find_licences(docs, catalogue), expected)
    assert rows(scan_licences(docs, catalogue.limit(0))) == [(1, [], False)]
    assert scan_licences(docs.limit(0), catalogue).isEmpty()


def test_reads_catalogue_of_long_texts_from_folder(spark, tmp_path):
    rng = random.Random(23)
    files = {
        "Made-Up-2.0+.txt": "Made-Up-2.0+",
        "Made Up.md": "Made Up",
        "MU-1.1": "MU-1.1",
    }
    cases = []
    for filename, licence in files.items():
        text = "\n\n".join(
            f"{generate_text(rng, 80)} and this License." for _ in range(60)
        )
        (tmp_path / filename).write_text(text)
        cases += [
            (variant, [licence], True) for variant in make_equivalent_variants(text)
        ]
        cases += [(f"{text} Not really.", [], False)]
    (tmp_path / "empty.txt").touch()
    catalogue = read_catalogue(spark, str(tmp_path)).union(standard_catalogue(spark))
    actual = scan_licences(
        documents(spark, enumerate(case[0] for case in cases)), catalogue
    )
    assert_same_rows(actual, [(doc_id, *case[1:]) for doc_id, case in enumerate(cases)])


@pytest.mark.tables("sf0.01")
def test_query_finds_licence_notices_in_stored_corpus(spark, data_dir):
    texts = {row["doc_id"]: row["text"] for row in plain.table(data_dir, "documents")}
    actual = collect_records(queries.licence_scan(spark, data_dir))
    assert len(actual) == len(texts) and any(row["licences"] for row in actual)
    for row in actual:
        lines = texts[row["doc_id"]].split("\n")
        assert (
            "Released under the MIT License." not in lines or "MIT" in row["licences"]
        )
        assert not row["licences"] or any(
            w in str(lines).lower() for w in ("licen", "reserved")
        )
