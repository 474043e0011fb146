"""Licence notices that were set into prose, found again."""

from __future__ import annotations

from fairway.llm import license_scan
from tests.llm.rows import ODD_TEXTS, SCHEMA, documents, prose

NOTICES = {"Apache": "Licensed under the Apache License, Version 2.0", "MIT": "released under the MIT license!", "Creative Commons": "Licensed under CC BY-NC 3.0.",
           "GPL": "This work is licensed under the GNU General Public License, version 2."}


def test_notices_in_prose(spark):
    prose_lines = [" ".join(prose(i, 3 + i % 20)) for i in range(300)]
    plain = [*ODD_TEXTS, *prose_lines, "the license of the driver was taken away", "a general work for the public"]
    texts = plain + [f"{prose_lines[i]}\n{n}\n{prose_lines[i + 9]}" for i, n in enumerate(NOTICES.values())]
    docs = documents(spark, texts)
    model = license_scan.train(spark, license_scan.paragraphs(docs).select("text"))
    found = {(r.doc_id, r.paragraph, r.family) for r in license_scan.scan(docs, model).collect()}
    assert found == {(len(plain) + i, 1, family) for i, family in enumerate(NOTICES)}
    assert license_scan.scan(spark.createDataFrame([], SCHEMA), model).count() == 0


def test_wrapped_and_other_notices(spark):
    plain = [" ".join(prose(i, 3 + i % 20)) for i in range(300)]
    notices = {
        "All rights reserved.": ["All rights reserved"], "Tous droits réservés": ["All rights reserved"],
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the conditions are met.": ["BSD"],
        "This work is licensed under\nthe GNU General Public\nLicense, version 3.": ["GPL"],
        "Distributed under the Eclipse Public License 2.0": ["unknown"], "Copyright (c) 2019 Example Ltd": ["unknown"],
        "Released under the MIT License.\nAll rights reserved.": ["All rights reserved", "MIT"],
    }
    docs = documents(spark, [*plain, *(f"{plain[i]}\n{n}\n{plain[i + 9]}" for i, n in enumerate(notices))])
    model = license_scan.train(spark, license_scan.paragraphs(docs).select("text"))
    rows = license_scan.scan(docs, model).collect()
    assert {n: sorted(r.family for r in rows if r.doc_id == 300 + i) for i, n in enumerate(notices)} == notices
    assert all(r.doc_id >= 300 for r in rows)


def test_notices_that_no_template_has(spark):
    plain = [" ".join(prose(i, 3 + i % 20)) for i in range(300)]
    notices = ["GNU Lesser General Public License v2.1 applies to this library.", "You may use this work for non-commercial purposes only.", "版权所有", "Все права защищены.",
               "SPDX-License-Identifier: EPL-2.0", "Some words come first. This module is released under the Eclipse Public License."]
    others = ["His copyright 2020 lawsuit made the news.", "Terms of the driving licence changed.", "They have all rights to be angry.", "The permission was denied by the mayor."]
    docs = documents(spark, [*plain, *notices, *others, None, ""])
    rows = license_scan.scan(docs, license_scan.train(spark, license_scan.paragraphs(docs).select("text"))).collect()
    found = {r.doc_id: r.family for r in rows}
    assert found == {300 + i: "All rights reserved" if i in (2, 3) else "unknown" for i in range(len(notices))} and len(rows) == len(notices)


def test_repeated_rows_are_scanned_each(spark):
    docs = documents(spark, ["Released under the MIT License."] * 3 + [" ".join(prose(i, 9)) for i in range(50)], [None, None, 7, *range(50)])
    rows = license_scan.scan(docs, license_scan.train(spark, license_scan.paragraphs(docs).select("text"))).collect()
    assert sorted((str(r.doc_id), r.family) for r in rows) == [("7", "MIT"), ("None", "MIT"), ("None", "MIT")]
