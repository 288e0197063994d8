"""Archives by round trip, classifiers by held-out rows, quality rules by brute force. All texts are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable

import numpy as np
import pytest
from pyspark.sql import functions as F

from commentlab.llm import perplexity, quality, toxicity, warc
from tests.llm.conftest import LONG, TEXTS, frame, prose


def test_archives(spark, tmp_path):
    big = "<p>" + prose(9, 300)
    html = {1: big, 2: big, 3: "small", 4: "small", 5: None, 6: "", 7: big, 8: "\r\n\r\n" + prose(8, 400)}
    pages = spark.createDataFrame([(k, None if k == 5 else f"http://x/{k}\n", h) for k, h in html.items()],
                                  "page_id long, url string, html string").repartition(3)
    files = warc.write_archives(pages, str(tmp_path / "a"), file_bytes=1500)
    assert files.count() > 1
    rows = {r["page_id"]: r for r in warc.read_archives(spark, str(tmp_path / "a")).collect()}
    for k, h in html.items():
        data, r = (h or "").encode(), rows[k]
        revisit = k in (1, 2)
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", 7) if revisit else ("response", None))
        assert r["payload"] == (None if revisit else data)
    warc.write_archives(pages.limit(0), str(tmp_path / "b"))
    assert warc.read_archives(spark, str(tmp_path / "b")).count() == 0
    odd = spark.createDataFrame([(None, None, big), (1, "u", big), (1, "u", big)], pages.schema)
    warc.write_archives(odd, str(tmp_path / "c"))
    assert warc.read_archives(spark, str(tmp_path / "c")).count() == 3


@pytest.fixture(scope="module")
def labelled(spark):
    """Every fifth text holds an insult, every fourth one is shouted."""
    rows = []
    for k in range(400):
        text = prose(100 + k, 60)
        text = text.replace(" ", " stupid ", 1) if k % 5 == 0 else text
        rows.append((k, text.upper().replace(" ", "!! ") if k % 4 == 0 else text))
    labels = spark.createDataFrame([(k, int(k % 4 > 0), int(k % 5 == 0)) for k in range(0, 400)] + [(9999, None, None)],
                                   "doc_id long, quality int, toxic int")
    return frame(spark, rows), labels


@pytest.mark.parametrize("module, label", [(quality, "quality"), (toxicity, "toxic")])
def test_classifiers(labelled, docs, empty, module, label):
    texts, labels = labelled
    model = module.fit(texts, labels.filter("doc_id < 300"))
    scored = texts.filter("doc_id >= 300").select("doc_id", module.score(model, texts["text"]).alias("score"))
    right = scored.join(labels, "doc_id").filter(f"(score >= 0.5) = ({label} = 1)").count()
    assert right >= 95
    assert all(0 <= r[0] <= 1 for r in docs.select(module.score(model, docs["text"])).collect())
    assert empty.select(module.score(model, empty["text"])).count() == 0
    untrained = module.fit(empty, labels)
    assert docs.select(module.score(untrained, docs["text"]).alias("s")).filter("s = 0.5").count() == len(TEXTS)


def test_insults_with_gaps_and_inserted_characters(spark, labelled):
    model = toxicity.fit(*labelled)
    texts = frame(spark, enumerate([f"{prose(1, 8)} {word} {prose(2, 8)}" for word in ("stu-pid", "s t u p i d", "stupxid", "nadir")]))
    scores = [r[0] for r in texts.select(toxicity.score(model, texts["text"])).collect()]
    assert min(scores[:3]) >= 0.5 > scores[3]


def test_quality_rules(docs, repeated, empty):
    for r in perplexity.judged(docs).collect():
        text = TEXTS[r["doc_id"]] or ""
        words, seen, repeats, windows = re.findall(r"[^\x20\x09-\x0D]+", text), set(), 0, {}
        for line in text.split("\n"):
            repeats += line in seen
            seen |= {line} if line.split() else set()
        for k in range(len(words) - 7):
            windows.setdefault(tuple(words[k:k + 8]), []).append(k)
        covered = {k + i for at in windows.values() if len(at) > 1 for k in at for i in range(8)}
        assert [r[m] for m in perplexity.MEASURES] == [
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(covered)]
        assert r["base_failed"] == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (r["kept"] and r["base_failed"])
    assert perplexity.judged(repeated).count() == 7
    assert perplexity.judged(empty).count() == 0


def test_a_large_language_leaves_the_model_of_a_small_one_whole(spark, monkeypatch):
    small = frame(spark, [(k, prose(200 + k, 60)) for k in range(20)]).withColumn("lang", F.lit("small"))
    large = frame(spark, [(1000 + k, LONG) for k in range(40)])
    bits = lambda docs: {r["doc_id"]: r["bits_per_byte"] for r in perplexity.judged(docs).filter("doc_id < 1000").collect()}
    alone = bits(small)
    monkeypatch.setattr(perplexity, "PART_BYTES", 1 << 16)
    assert bits(small.union(large)) == pytest.approx(alone, rel=1e-5)


def plain_bits(learned: list[bytes], frequency) -> Callable[[bytes], float]:
    """Modified Kneser-Ney with dictionaries: the bits of the last byte of an n-gram."""
    levels = {6: {}}
    for k, text in enumerate(learned):
        for i in range(len(text) - 5):
            n, held = levels[6].get(text[i:i + 6], (0, set()))
            levels[6][text[i:i + 6]] = n + 1, held | {k}
    for order in (5, 4, 3):
        levels[order] = {}
        for gram, (_, held) in levels[order + 1].items():
            n, before = levels[order].get(gram[1:], (0, set()))
            levels[order][gram[1:]] = n + 1, before | held
    few, contexts = Counter(), defaultdict(list)
    for order, grams in levels.items():
        for gram, (n, held) in grams.items():
            contexts[gram[:-1]].append(gram)
            few[order, gram[-3:-1], n] += len(held) > 1

    def cut(gram: bytes) -> float:
        n, held = levels[len(gram)][gram]
        if len(held) == 1:
            return n
        k = min(n, 3)
        n1, n2, low, high = (few[len(gram), gram[-3:-1], x] for x in (1, 2, k, k + 1))
        found = k - (k + 1) * n1 / (n1 + 2 * n2) * high / low if n1 + n2 and low else 0
        return found if found > 0 else k / 2

    def p(gram: bytes) -> float:
        if len(gram) < 3:
            return frequency[gram[-1]]
        after = contexts[gram[:-1]]
        if not after:
            return p(gram[1:])
        total = sum(levels[len(gram)][g][0] for g in after)
        own = levels[len(gram)][gram][0] - cut(gram) if gram in after else 0
        return own / total + sum(map(cut, after)) / total * p(gram[1:])

    return lambda gram: -math.log2(p(gram))


def test_bits_equal_a_plain_model(spark, tmp_path):
    texts = [prose(400 + k, 150) for k in range(6)] + [prose(500, 10), "abc", None]
    assert len({zlib.crc32(t.encode()) % perplexity.MOST_OWNERS for t in texts[:6]}) == 6
    docs, numbers = frame(spark, enumerate(texts)).repartition(2), {"en": 1}
    counts = perplexity.count_bytes(docs, numbers) + 1.0
    frequency = counts / counts.sum(axis=1, keepdims=True)
    anything = perplexity.ByteMix(-np.log2(frequency), np.full(2, -np.inf), np.full(2, np.inf))
    perplexity.pieces(docs, numbers, anything, 64).write.parquet(str(tmp_path / "pieces"))
    held = spark.read.parquet(str(tmp_path / "pieces"))
    grams = held.filter("part >= 0")
    bits = perplexity.look_up(grams, perplexity.train(grams, frequency))
    found = {r["doc_id"]: r["bits_per_byte"] for r in perplexity.score(held.filter("part < 0"), bits, 64, 4).collect()}
    plain = plain_bits([t.encode() for t in texts[:6]], frequency[1])
    for k, text in enumerate(texts):
        each = [plain(text.encode()[i:i + 6]) for i in range(len(text or "") - 5)]
        assert found[k] == (pytest.approx(sum(each) / len(each), rel=1e-3) if each else None)


def test_junk_is_rejected_by_its_perplexity(spark):
    # The junk is made up for the test: symbols after every word, and letters in random order.
    texts = {k: prose(300 + k, 80) for k in range(300)}
    for k in range(0, 300, 20):
        texts[k] = texts[k].replace(" ", "%%% ")
        texts[k + 1] = "".join(random.Random(k).sample(texts[k + 1], len(texts[k + 1])))
    rows = perplexity.judged(frame(spark, texts.items())).filter("NOT base_failed").collect()
    junk, clean = ([r["kept"] for r in rows if (r["doc_id"] % 20 < 2) == x] for x in (True, False))
    assert len(junk) >= 25 and not any(junk)
    assert sum(clean) >= 0.98 * len(clean) > 0
