"""Tests for license scanning. Notices are embedded in synthetic text, and some are deliberately altered."""

import hashlib
import re
import textwrap
from random import Random

import pytest
import zstandard

from kithstar.llm import licenses, queries
from kithstar.llm.license_templates import TEMPLATES, LicenseTemplate
from kithstar.llm.license_texts import GRANTS, FULL_TEXTS
from kithstar.llm.spdx import parse_expression
from kithstar.llm.wording import Passage, Wording
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    generate_text,
    table,
    with_placeholder_columns,
)

NOTICE_TEMPLATES = [template for template in TEMPLATES if template.kind == "notice"]
MIT = re.sub(r"\[.*?\] ", "", FULL_TEXTS["MIT"])


def scan_texts(spark, *texts, **options):
    docs = spark.createDataFrame([(text,) for text in texts], "text string")
    scanned_df = licenses.scan_licenses(
        with_placeholder_columns(docs, "row", "findings"), **options
    )
    assert scanned_df.columns == ["text", "row", "licenses", "terms", "findings"]
    return scanned_df.collect()


def fill_template(wording, rng):
    """Generate a random text that matches the template wording."""
    with_alternatives = re.sub(
        r"[\w©]+(\|[\w©]+)+", lambda match: rng.choice(match[0].split("|")), wording
    )
    with_optionals = re.sub(
        r"\[(.*?)\]", lambda match: rng.choice([match[1], ""]), with_alternatives
    )
    return " ".join(with_optionals.replace("<holder>", "Example Makers").split()).strip(
        "(),"
    )


def test_identifies_every_notice_template_with_random_slot_values(spark):
    rng, templates = Random(0), NOTICE_TEMPLATES * 5
    notices = [
        "\n# ".join(
            textwrap.wrap(
                fill_template(template.wording, rng).upper(), 40, break_on_hyphens=False
            )
        )
        for template in templates
    ]
    texts = [
        f"é😀 {generate_text(n, 90)} the. {notice}. {generate_text(-n, 90)}"
        for n, notice in enumerate(notices)
    ]
    for template, notice, row in zip(
        templates, notices, scan_texts(spark, *texts), strict=True
    ):
        [finding] = row.findings
        assert (finding.license, finding.similarity, finding.confirmed) == (
            template.license,
            1.0,
            True,
        )
        assert (
            row.text[finding.start : finding.end] == notice
            and row.terms == template.terms
        )


def test_differences_outside_slots_are_reported_and_unconfirmed(spark):
    clause = "Resale and military use are strictly prohibited."
    rows = scan_texts(
        spark,
        MIT.replace("any person", "anybody").replace("merge, ", ""),
        MIT.replace("is hereby", "is not hereby"),
        MIT.replace("without restriction", "for academic research only"),
        "Released under the MIT License.\n"
        + MIT.replace("IN NO EVENT", f"{clause} IN NO EVENT"),
        "Licensed under the GNU General Public License, version 1.",
    )
    assert [(row.licenses, row.terms) for row in rows] == [([], "unknown")] * 5
    assert [
        (row.findings[-1].missing_words, row.findings[-1].added_words) for row in rows
    ] == [
        (["any", "person", "merge"], ["anybody"]),
        ([], ["not"]),
        (["without", "restriction"], ["for", "academic", "research", "only"]),
        ([], clause.lower()[:-1].split()),
        (["2"], ["1"]),
    ]


def test_license_text_with_inserted_sentence_is_unconfirmed(spark):
    texts = []
    for wording in FULL_TEXTS.values():
        words = fill_template(wording, Random(1)).split()
        for i in range(1, len(words), 3):
            insertion = "Ask first." if i % 10 else f"{generate_text(i, 80)}."
            texts.append(" ".join([*words[:i], insertion, *words[i:]]))
    assert {(len(row.licenses), row.terms) for row in scan_texts(spark, *texts)} == {
        (0, "unknown")
    }


def test_notice_with_extra_words_in_sentence_is_unconfirmed(spark):
    rows = scan_texts(
        spark,
        "This is not licensed under the MIT License.",
        "This isn't licensed under the MIT License.",
        "This code is no longer\nlicensed under the MIT License.",
        "THIS IS NOT\nLICENSED UNDER THE MIT LICENSE.",
        "I wish this code were released under the MIT License.",
        "Nothing here is licensed under the MIT License.",
        "Licensed under the MIT License for personal study.",
        "Not available under CC BY 4.0",
        "# formerly SPDX-License-Identifier: MIT",
    )
    for row in rows:
        [finding] = row.findings
        assert (row.licenses, finding.similarity) == (
            [],
            1.0,
        ) and finding.other_words > 0


def test_detects_common_license_declarations(spark):
    cc_long_form = "This work is licensed under a Creative Commons Attribution-NonCommercial-{} 4.0"
    expected = {
        "Content is available under CC BY-SA 4.0": "CC-BY-SA-4.0",
        "Distributed under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "Shared under a Creative Commons Attribution 4.0": "CC-BY-4.0",
        "License: CC BY-NC 4.0": "CC-BY-NC-4.0",
        f"{cc_long_form.format('ShareAlike')} International License.": "CC-BY-NC-SA-4.0",
        f"{cc_long_form.format('NoDerivatives')} International License.": "CC-BY-NC-ND-4.0",
        "Copyright 2020 Example Makers\nReleased under the terms of the GPLv3.": "GPL-3.0",
        "© 2020 Example Makers, all rights reserved": "All-Rights-Reserved",
    }
    assert [row.licenses for row in scan_texts(spark, *expected)] == [
        [name] for name in expected.values()
    ]


def test_parses_full_spdx_lines(spark):
    expected = {
        "MIT AND GPL-3.0-only": (["GPL-3.0", "MIT"], "copyleft"),
        "(mit OR CC-BY-NC-SA-4.0)": (["CC-BY-NC-SA-4.0", "MIT"], "permissive"),
        "GPL-2.0+ WITH Linux-syscall-note": (["GPL-2.0"], "copyleft"),
        "CC-BY-NC-SA-4.0 AND CC-BY-ND-3.0": (
            ["CC-BY-NC-SA-4.0", "CC-BY-ND-3.0"],
            "restricted",
        ),
        "MIT AND LicenseRef-Own": ([], "unknown"),
        "MIT for study only": ([], "unknown"),
        **{
            template.license: ([template.license], template.terms)
            for template in NOTICE_TEMPLATES
        },
    }
    texts = [
        f"x = 1\n/* SPDX-License-Identifier: {expression} */\nimport os"
        for expression in expected
    ]
    for (expression, expected_result), row in zip(
        expected.items(), scan_texts(spark, *texts), strict=True
    ):
        assert (row.licenses, row.terms) == expected_result
        [matched_text] = {
            row.text[finding.start : finding.end] for finding in row.findings
        }
        assert matched_text == f"SPDX-License-Identifier: {expression}"


@pytest.mark.parametrize(
    "line, terms",
    [
        ("A OR B AND C", "permissive"),
        ("(A OR B) AND C", "restricted"),
        ("C AND B OR C OR B AND A", "copyleft"),
        ("(" * 5000 + "A" + ")" * 5000, "permissive"),
        ("A WITH Own-clause", "unknown"),
        ("A OR Z", "unknown"),
        *(
            (malformed, "unknown")
            for malformed in ("", "A B", "A OR", "(A", "A)", "A) OR (B", "()")
        ),
    ],
    ids=lambda value: value[:30],
)
def test_spdx_expression_grammar(line, terms):
    terms_by_license = {"A": "permissive", "B": "copyleft", "C": "restricted"}
    assert parse_expression(line, terms_by_license).terms == terms


def test_detects_every_template_at_max_edit_distance(spark):
    # Synthetic noise: apply a substitution, deletion or insertion to a fifth of each template's words.
    rng, texts = Random(1), []
    for n, template in enumerate(TEMPLATES * 20):
        words = Wording(template.wording).required
        for i in rng.sample(range(len(words)), len(words) // 5):
            words[i] = rng.choice(["xyz", "", f"xyz {words[i]}"])
        texts.append(
            f"{generate_text(n, 30)} {' '.join(words)}. {generate_text(n + 1, 30)}"
        )
    assert [row.text for row in scan_texts(spark, *texts) if not row.findings] == []


def test_no_findings_without_compression_dictionaries(spark, monkeypatch):
    original_compressor = licenses._compressor
    monkeypatch.setattr(
        licenses, "_compressor", lambda dictionary: original_compressor(b"")
    )
    assert [row.findings for row in scan_texts(spark, MIT, "All rights reserved.")] == [
        [],
        [],
    ]


def test_custom_templates_and_tie_breaking(spark):
    custom_templates = [
        LicenseTemplate(name, "restricted", "Keep your hands off these pages")
        for name in "BA"
    ]
    texts = [
        ("Get your hands off these texts!",),
        ("Keep your hands off these pages!",),
    ]
    docs = spark.createDataFrame(texts, "text string")
    fuzzy, exact = licenses.scan_licenses(
        docs, templates=custom_templates, min_similarity=0.6
    ).collect()
    assert (fuzzy.licenses, fuzzy.findings[0].added_words) == ([], ["get", "texts"])
    assert exact.licenses == ["B"]


def test_license_files_with_title_holder_and_numbered_clauses(spark):
    copyright_line = "Copyright (c) 2020 Example Makers"
    bsd_3, bsd_2 = (
        re.sub(r"[\[\]]|\|any", "", FULL_TEXTS[name]).replace(
            "<holder>", "Example, Inc."
        )
        for name in ("BSD-3-Clause", "BSD-2-Clause")
    )
    rows = scan_texts(
        spark,
        f"MIT License\n\n{copyright_line}\n\n{MIT}.",
        f"BSD 3-Clause License\n\n{copyright_line}\nAll rights reserved.\n\n{bsd_3}.",
        f"{copyright_line}\n\n{bsd_2}.",
        "Apache License\n  Version 2.0, January 2004\n\nTERMS AND CONDITIONS FOR USE",
        f"Released under the ISC License. {MIT}.",
        f"{GRANTS['BSD']}:\n\n1. Pay the makers.",
    )
    expected = [
        ["MIT"],
        ["BSD-3-Clause"],
        ["BSD-2-Clause"],
        ["Apache-2.0"],
        ["ISC", "MIT"],
        [],
    ]
    assert [row.licenses for row in rows] == expected
    [finding] = rows[0].findings
    assert rows[0].text[finding.start : finding.end] == MIT
    assert rows[2].findings[0].slot_words == ["example", "inc"] * 2


def extract_riders(row):
    return {
        row.text[slice(*finding.rider)] for finding in row.findings if finding.rider
    }


def test_reports_rider_anywhere_in_license_file(spark):
    copyright_line = "Copyright (c) 2019-2020 A. Maker <a@example.test>, Example, Inc. and contributors"
    clean_cases, rider_cases = {}, {}
    for name, wording in FULL_TEXTS.items():
        parts = [
            f"The {name} License ({name})",
            copyright_line,
            f"{fill_template(wording, Random(3))}.",
        ]
        clean_cases["\n\n".join(parts)] = [name]
        for i in range(len(parts) + 1):
            for rider in ("Ask first", generate_text(i, 30)):
                rider_cases["\n\n".join([*parts[:i], f"{rider}.", *parts[i:]])] = rider
    rider_cases[f"Copyright 2020 Example Makers. No Resale.\n\n{MIT}"] = "No Resale"
    rider_cases[f"© Example Makers, for study only\n\n{MIT}"] = (
        "© Example Makers, for study only"
    )

    for row in scan_texts(spark, *clean_cases) + scan_texts(
        spark, *clean_cases, scope="text"
    ):
        assert (row.licenses, row.terms) == (clean_cases[row.text], "permissive")
    for row in scan_texts(spark, *rider_cases, scope="text"):
        assert (row.licenses, row.terms, extract_riders(row)) == (
            [],
            "unknown",
            {rider_cases[row.text]},
        )


def test_scope_limits_rider_detection(spark):
    header = "# Copyright 2020 Example Makers\n# Released under the MIT License."
    texts = [
        header,
        f"{header}\r\n#\r\nimport os",
        f"{header} Not for resale.\n\nimport os",
        "// SPDX-License-Identifier: MIT\n// but not for resale",
        f"{header}\n\n" + (generate_text(1, 1000) + ".\n") * 100,
        None,
        "",
    ]
    for scope, confirmed_indices in {
        "sentence": [*range(5)],
        "paragraph": [0, 1, 4],
        "text": [0],
    }.items():
        rows = scan_texts(spark, *texts, scope=scope)
        assert [i for i, row in enumerate(rows) if row.licenses] == confirmed_indices
    with pytest.raises(ValueError, match="scope"):
        scan_texts(spark, header, scope="page")


def test_detects_multiple_notices_and_ignores_keyword_mentions(spark):
    multiple_notices, all_notices, keywords_only = scan_texts(
        spark,
        "All rights reserved. Licenced under CC BY 4.0, or licensed under CC BY-NC-SA 4.0.",
        ".\n\n".join(
            fill_template(template.wording, Random(2))
            for template in NOTICE_TEMPLATES * 2
        ),
        "The driving license was released under pressure, with permission; all seats reserved.",
    )
    assert multiple_notices.licenses == [
        "All-Rights-Reserved",
        "CC-BY-4.0",
        "CC-BY-NC-SA-4.0",
    ]
    confirmed = [
        finding.license for finding in all_notices.findings if finding.confirmed
    ]
    assert confirmed == [template.license for template in NOTICE_TEMPLATES * 2]
    assert (keywords_only.findings, keywords_only.terms) == ([], None)


def test_null_empty_duplicate_and_very_long_texts(spark):
    long_text = (generate_text(1, 1000) + ". ") * 300 + "Released under the MIT License"
    rows = scan_texts(
        spark, None, "", "license", "license", "SPDX-License-Identifier:", long_text
    )
    assert [row.licenses for row in rows] == [[], [], [], [], [], ["MIT"]]
    assert rows[-1].findings[0].end == len(long_text)


def test_empty_input_returns_no_rows(spark):
    assert (
        licenses.scan_licenses(spark.createDataFrame([], DOCUMENTS_SCHEMA)).collect()
        == []
    )


def test_document_licenses_match_brute_force_template_ranking(spark, medium_data):
    def hash_words(words):
        return b"".join(hashlib.sha1(word.encode()).digest()[:8] for word in words)

    def to_regex(token):
        return f"(?: (?:{'|'.join(map(re.escape, token.choices)) or r'\S+'})){'?' * token.optional}"

    wordings = [Wording(template.wording) for template in NOTICE_TEMPLATES]
    patterns = [
        re.compile("".join(map(to_regex, wording.places))) for wording in wordings
    ]
    dictionaries = (
        zstandard.ZstdCompressionDict(hash_words(wording.required))
        for wording in wordings
    )
    compressors = [
        zstandard.ZstdCompressor(dict_data=dictionary) for dictionary in dictionaries
    ]

    def compression_savings(block):
        baseline_size = len(zstandard.compress(block + bytes(64)))
        return [
            baseline_size - len(compressor.compress(block + bytes(64)))
            for compressor in compressors
        ]

    full_savings = [
        compression_savings(hash_words(wording.required))[i]
        for i, wording in enumerate(wordings)
    ]

    def detect_licenses(line):
        words = Passage(line).words
        savings = compression_savings(hash_words(words))
        sentence = "".join(f" {word}" for word in words)
        ranking = sorted(
            range(len(NOTICE_TEMPLATES)), key=lambda i: full_savings[i] - 2 * savings[i]
        )
        return {
            NOTICE_TEMPLATES[i].license
            for i in ranking[:8]
            if patterns[i].fullmatch(sentence)
        }

    expected = {
        doc["doc_id"]: sorted(
            set().union(*map(detect_licenses, set(doc["text"].split("\n"))))
        )
        for doc in table(medium_data, "documents")
    }
    actual = queries.document_licenses(spark, medium_data).collect()
    assert {row.doc_id: row.licenses for row in actual} == expected
    assert len({name for names in expected.values() for name in names}) == 5


def test_document_licenses_match_substring_search(spark, medium_data):
    phrases = {
        "All-Rights-Reserved": "all rights reserved",
        "Apache-2.0": "licensed under the apache license, version 2.0",
        "CC-BY-NC-4.0": "licensed under cc by-nc 4.0",
        "GPL-3.0": "licensed under the gnu general public license, version 3",
        "MIT": "released under the mit license",
    }
    expected = {
        doc["doc_id"]: [
            name for name, phrase in phrases.items() if phrase in doc["text"].lower()
        ]
        for doc in table(medium_data, "documents")
    }
    actual = {
        row.doc_id: sorted(
            {finding.license for finding in row.findings if finding.similarity == 1}
        )
        for row in queries.document_licenses(spark, medium_data).collect()
    }
    assert actual == expected and any(expected.values())
