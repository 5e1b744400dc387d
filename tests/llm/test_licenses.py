import re

from canopy.llm.licenses import PHRASES, TEMPLATES, scan_licenses

FILLER = "alpha beta gamma delta the of under work " * 30
TEXTS = [
    None, "", "MIT License", "mit-license; the MIT\nLicense", "permit license", "é MIT License", "\x00mit license" + "x" * 9,
    FILLER + "Released under the MIT License.", FILLER + "This work is licensed under the GNU General Public License, version 3." + FILLER,
    "Licensed under the Apache License, Version 2.0. " + FILLER + "general public license general public license",
    FILLER + "Redistribution and use in source and binary forms, with or without modification, are permitted provided that these conditions are met",
    "use of source and binary forms in the software without restriction", FILLER,
]


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    base = [(i, label) for i in range(len(words)) for phrase, label in PHRASES.items() if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in base]
    return len(words), len(base), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in base}))


def test_phrases_and_templates(spark):
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(TEXTS * 2)], "doc_id long, text string, score int")
    rows = {r.doc_id: r for r in scan_licenses(docs).collect()}
    assert {i: r[1:6] for i, r in rows.items()} == {i: plain(t) for i, t in enumerate(TEXTS * 2)}
    assert [rows[i].labels for i in (7, 8, 9, 10, 11, 12)] == ["mit", "gpl,gpl-3.0", "apache,apache-2.0,gpl", "bsd", "", ""]
    assert all(0 <= r.score <= 1 and (r.score > 0) == bool(r.labels) for r in rows.values())
    assert scan_licenses(docs.limit(0)).count() == 0


def test_notices_side_by_side(spark):
    texts = [text for _, text, _ in TEMPLATES]
    stray = " ".join(w for text in texts for w in reversed(text.split()))  # every licence word, no notice
    files = [" ".join(texts), f"{texts[1]} {FILLER} {texts[7]}", f"{texts[1]} {FILLER} {texts[2]}", *[f"{stray} {text} {stray}" for text in texts]]
    docs = spark.createDataFrame(list(enumerate(files + [FILLER] * 40)), "doc_id long, text string")
    found = {r.doc_id: set(r.labels.split(",")) for r in scan_licenses(docs).collect()}
    assert found[0] >= {label for label, _, _ in TEMPLATES}
    assert found[1] >= {"mit", "mpl-2.0"} and found[2] >= {"mit", "apache-2.0"}
    assert all(label in found[3 + i] for i, (label, _, _) in enumerate(TEMPLATES))
