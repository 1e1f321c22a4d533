"""Digest columns of the corpus questions against plain versions, over tables the tests write.

All texts, credentials and notices here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import time

from telemetra.llm import licenses, queries

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
SECRETS = {
    "assign": (re.compile(r"""(?a:(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""), 1, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}


def mixed(pieces: list[str], seed: int, count: int = 250) -> list[str | None]:
    random_ = random.Random(seed)
    return ["".join(random_.choice(pieces) for _ in range(random_.randrange(25))) for _ in range(count)] + [None, "", " \n"]


def written(spark, folder, texts):
    rows = [(i, text, "extra") for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, found string").write.parquet(f"{folder}/documents.parquet")
    return texts


def test_licence_phrases(spark, scratch_dir):
    pieces = [
        "General Public License", "general ", "public-license ", "CC BY", "cc-by 4.0 ", "all rights\nreserved.", " ", ", ", ">= 10k ", ">= 2", ">=2.1 ", ">= 3. ",
        "2+", "10+k ", "é", "gplv2 ", "under the ", "copyright 2020 ", "cc  by", "license version 3 ",
    ]
    texts = written(spark, scratch_dir, mixed(pieces, 1))
    found = {r.doc_id: r for r in queries.licensed_documents(spark, scratch_dir).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(at, label) for phrase, label in PHRASES.items() for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split()]
        row, starts = found[i], [at for at, _ in places] or [None]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), len(places), min(starts), max(starts)), text
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(row.base_labels.split(",")) <= set(row.labels.split(",")) | {""} and 0 <= row.score <= 1


def test_many_notices_take_time_in_proportion():
    def seconds(lines: int) -> float:
        start = time.process_time()
        assert len(licenses.notices_in("copyright 2020 by someone else\n" * lines)[0]) == lines
        return time.process_time() - start

    seconds(500)
    assert seconds(16_000) < 12 * max(seconds(4_000), 0.05)


def test_base_secrets(spark, scratch_dir):
    pieces = [
        "password", "PassWd", "api_key", "apikey", "token", " = ", ":", "=", '"', "'", " ", "\n", "hunter2", "a.b-c/d+e", "AKIA" + "Q7" * 8, "AKIA", "XYZ9" * 4,
        "0123456789abcdef", "deadbeef" * 3, "é", "😀", ";",
    ]
    texts = written(spark, scratch_dir, mixed(pieces, 2))
    found = {r.doc_id: r for r in queries.leaked_secrets(spark, scratch_dir).collect()}
    for i, text in enumerate(texts):
        spans = []
        for kind, (pattern, group, least) in SECRETS.items():
            spans += [(m.start(), kind, m.end()) for m in pattern.finditer(text or "") if len(m[group]) >= least]
        spans.sort(key=lambda s: (s[0], list(SECRETS).index(s[1])))
        row, listed = found[i], ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(s[1] == kind for s in spans) for kind in SECRETS), text
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), (text, listed, row.spans)
        assert set(listed.split(",")) <= set(row.spans.split(",")) | {""}
