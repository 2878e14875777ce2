"""Typed spans against Python's regular expressions, and identifiers found by context."""

import hashlib
import os
import re

import pytest
from corpus_rows import odd_documents, sample_documents

from quarry.llm import personal_data


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))) % 10 == 0


def direct_spans(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    ]
    found = [(m.start(), k, m.end()) for k, (_, p, ok) in enumerate(kinds) for m in re.finditer(p, text or "") if ok(m[0])]
    return [f"{kinds[k][0]}:{a}:{b}" for a, k, b in sorted(found)]


#: Made up for the test: no address, number or key here belongs to anyone.
TEXTS = [
    "a@b.c@d.e _x@y.z a..b@c a@b a.b+c@d-e.f.g", "x@y.com_x@y.z", "1.2.3.4.5.6.7.8 256.1.1.1 0001.02.3.255 1.2.3",
    "4111 1111 1111 1111 and 4111-1111-1111-1112 5", "+1 (988) 555-2485 +12 +1 2 3 +44.20.7946.0958)", "9" * 4000, "a" * 50000 + "@b.c",
    "é 😀 mail: ü@x.org u@x.org 😀 10.0.0.1", None, "", "+" * 3000, "1 " * 3000,
]


@pytest.mark.parametrize("kind", ["made up", "odd", "sample", "empty"])
def test_typed_spans_match_python(spark, data_dir, kind):
    docs = sample_documents(spark, data_dir) if kind == "sample" else odd_documents(spark, {"made up": TEXTS, "odd": None, "empty": []}[kind])
    expected, texts = [], {}
    for r in docs.select("doc_id", "text").collect():
        spans = direct_spans(r["text"])
        expected.append((str(r["doc_id"]), hashlib.sha256(",".join(spans).encode()).hexdigest(), *(sum(s.startswith(k) for s in spans) for k in personal_data.KINDS[:-1])))
        texts.setdefault(str(r["doc_id"]), []).append(spans)
    found = personal_data.list_personal_data(docs).collect()
    assert sorted((str(r["doc_id"]), r["base_sha256"], r["n_email"], r["n_ip"], r["n_card"], r["n_phone"]) for r in found) == sorted(expected)
    for r in found:
        assert any(set(spans) <= set(r["spans"].split(",")) for spans in texts[str(r["doc_id"])])


def test_context_finds_identifiers_without_a_known_form(spark):
    #: Made up for the test: key-like strings after "secret=" teach that context.
    keys = [hashlib.md5(str(i).encode()).hexdigest() for i in range(30)]
    texts = [f"the secret={k} is here" for k in keys] + ["my secret=tiger-77 here", "chapter 12345678 of it", "page 2024-2025 too"]
    found = {r["doc_id"]: r["spans"] for r in personal_data.list_personal_data(odd_documents(spark, texts)).collect()}
    assert found[3 * 30] == "id:10:18" and found[3 * 31] == "" and found[0] == "id:11:43"


def test_masks_replace_the_spans_alone(spark, data_dir):
    texts = ["write to u@x.org or 10.0.0.1.", "plain", None, "+1 (988) 555-2485"]
    masked = personal_data.mask_personal_data(odd_documents(spark, texts)).where("source = 's'").orderBy("doc_id").collect()
    assert [r["text"] for r in masked if r["doc_id"] != 3 or r["text"] == "plain"][:3] == ["write to [email] or [ip].", "plain", None]
    assert "[phone]" in {r["text"] for r in masked}
    docs = sample_documents(spark, data_dir)
    done = personal_data.mask_personal_data(docs)
    assert done.schema == docs.schema and done.count() == docs.count()
    assert personal_data.list_personal_data(done).where("n_email + n_ip + n_card + n_phone > 0").count() == 0
