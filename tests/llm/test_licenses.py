from lakeml.llm.licenses import NOTICES, find_licenses


def test_notices_are_told_apart_by_their_wording(spark):
    filler = "some prose that has nothing to do with it " * 50
    docs = [
        (1, f"{filler}\nThis work is licensed under the GNU General Public License, version 3.\n{filler}", ["GPL-3.0"]),
        (2, "This program is licensed under the GNU General Public License version 2.", ["GPL-2.0"]),
        (3, "licensed  under CC BY-NC 4.0", ["CC-BY-NC-4.0"]),
        (4, f"{filler} Licensed under the Apache License, Version 2.0. {filler}", ["Apache-2.0"]),
        (5, "Licensed under the Apache License, Version 9.0.", []),
        (6, "She has a driving license, and the permission is hers.", []),
        (7, None, []), (8, "", []), (9, "no mention", []),
        (10, "Released under the MIT License.\n\nLicensed under CC BY 4.0.", ["CC-BY-4.0", "MIT"]),
        (11, "licence " * 5000, []),
    ]
    df = spark.createDataFrame([(i, t, "x") for i, t, _ in docs], "doc_id bigint, text string, license string")
    got = {}
    for r in find_licenses(df).collect():
        got.setdefault(r["doc_id"], []).append(r["license"])
    assert {i: sorted(x) for i, x in got.items()} == {i: want for i, _, want in docs if want}


def test_all_notices_of_a_passage_and_wrapped_ones(spark):
    bsd = "Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that"
    docs = [
        (1, "Released under the MIT License. Licensed under CC BY 4.0.", ["CC-BY-4.0", "MIT"]),
        (2, f"# {bsd}", ["BSD-3-Clause"]),
        (3, "Released under MIT License. Released under the MIT License.\r\nLicensed under CC BY-SA 4.0.", ["CC-BY-SA-4.0", "MIT", "MIT"]),
        (4, "Licensed under the Apache License, Version 9.0. Licensed under the Apache License, Version 2.0.", ["Apache-2.0"]),
        (5, "Licensed under CC BY 4.0.\n" * 300, ["CC-BY-4.0"] * 300),
        (6, "Licensed under CC\n\nBY 4.0.", []),
    ]
    got = {}
    for r in find_licenses(spark.createDataFrame([d[:2] for d in docs], "doc_id bigint, text string")).collect():
        got.setdefault(r["doc_id"], []).append(r["license"])
    assert {i: sorted(x) for i, x in got.items()} == {i: want for i, _, want in docs if want}


def test_source_file_heads_and_names(spark):
    gpl = """/* This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU {}General Public License as published by
 * the Free Software Foundation, either version {} of the License, or
 * (at your option) any later version. */"""
    docs = [
        ("# SPDX-License-Identifier: Apache-2.0\nimport os", ["Apache-2.0"]),
        ("BSD 3-Clause License\n\nCopyright (c) 2020", ["BSD-3-Clause"]),
        (gpl.format("", 3), ["GPL-3.0"]), (gpl.format("", 2), ["GPL-2.0"]), (gpl.format("Affero ", 3), ["AGPL-3.0"]), (gpl.format("", 7), []),
        ("This work is licensed under a Creative Commons Attribution 4.0 International License.", ["CC-BY-4.0"]),
        ("Creative Commons Attribution-ShareAlike 4.0 International License", ["CC-BY-SA-4.0"]),
        ("SPDX-License-Identifier: Unknown-1.0", []),
        *[(f"{text} and so on", [name]) for name, own in NOTICES.items() for text in own],
    ]
    got = {i: [] for i in range(len(docs))}
    for r in find_licenses(spark.createDataFrame(list(enumerate(d[0] for d in docs)) * 2, "doc_id bigint, text string")).collect():
        got[r["doc_id"]].append(r["license"])
    assert got == {i: want * 2 for i, (_, want) in enumerate(docs)}  # every row is given twice


def test_empty_table(spark):
    assert find_licenses(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
