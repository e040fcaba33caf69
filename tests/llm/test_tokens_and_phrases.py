"""Byte-pair ids, phrases and infilling against plain versions. All texts are made up for these tests."""

import collections
import os
import random
import re

import pytest
import tiktoken

from spendcast.llm import byte_pairs, infill, phrases

ODD = [None, "", " \n\t ", "one", "it's  12 o'clock,\nisn't it? 'Sam's' naïve ½ café", "\n\n\n", "é é 😀   end\x1c.\x85",
       "<P> in a text", "a" * 5000, "line\n" * 3000 + "last", "= " * 3000, "ΑΣ ΟΔΟΣ\r\n\r\n x"]
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def reference(ranks):
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=byte_pairs.encoder(ranks).tokens.ranks,
                             special_tokens={})


def signs(draw: random.Random, n: int) -> str:
    return "".join(draw.choices(["a", "b", "th", "ing", " ", "  ", "\n", "'", "re", "'s", "é", "中", "🙂", "23", "==",
                                 "\t", "x" * 5, "A", "и", "\x1c", "\x85"], k=n))


def test_texts_are_encoded_as_the_reference_does_and_decode_to_themselves(spark, ranks, reference):
    draw = random.Random(1)
    texts = ODD + [signs(draw, 30) for _ in range(300)] + ["again", "again"]
    rows = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    encoded = byte_pairs.encode_texts(rows, ranks)
    found = encoded.select("doc_id", "ids", byte_pairs.decoded(encoded["ids"], ranks).alias("back")).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row.doc_id] or ""
        assert row.ids == reference.encode_ordinary(text) and bytes(row.back) == text.encode()
    assert byte_pairs.encode_texts(rows.limit(0), ranks).count() == 0


def test_neighbours_stay_apart_just_when_merging_keeps_them_apart(ranks):
    tokens, draw = byte_pairs.Tokens(ranks), random.Random(2)
    short = [t for t, b in tokens.bytes.items() if len(b) < 4]
    for _ in range(5000):
        left, right = draw.choices(short, k=2) if draw.random() < 0.9 else draw.choices(short, k=1) * 2
        together = tokens.merge(tokens.bytes[left] + tokens.bytes[right])
        assert tokens.apart(left, right) == (together == [left, right])


def test_edited_texts_have_the_ids_of_a_new_encoding(ranks, reference):
    tokens, draw = byte_pairs.Tokens(ranks), random.Random(3)
    for _ in range(300):
        draft = byte_pairs.Draft(tokens, signs(draw, 12))
        for _ in range(6):
            start, end = sorted(draw.randint(0, len(draft.text)) for _ in range(2))
            if draw.random() < 0.4:
                draft.append(signs(draw, 2))
            else:
                draft.replace(start, end, signs(draw, draw.randint(0, 3)))
            assert draft.ids == reference.encode_ordinary(draft.text), repr(draft.text)


@pytest.mark.parametrize("rate", [100, 60])
def test_texts_are_cut_between_lines_and_can_be_restored(spark, rate):
    texts = ODD + [f"{i}\n{i}\nthree" for i in range(60)]
    rows = spark.createDataFrame([(i if i > 3 else None, t, "old") for i, t in enumerate(texts)],
                                 "doc_id long, text string, form string")
    found = infill.fill_in_middle(rows, rate=rate)
    found = found.select("*", infill.restore(found["output"], found["form"]).alias("back")).collect()
    assert collections.Counter(r.text for r in found) == collections.Counter(texts)
    forms = collections.Counter(r.form for r in found)
    assert forms["psm"] > 5 and forms["spm"] > 5 and (forms["plain"] > 10) == (rate == 60)
    for r in found:
        text = r.text or ""
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        assert r.n == len(lines) and r.back == text
        if r.form == "plain":
            assert r.output == text and r.prefix_chars is None and r.middle_chars is None
            continue
        assert not re.search("<[PSM]>", text)
        cuts = {len("".join(lines[:k])) for k in range(len(lines) + 1)}
        end = r.prefix_chars + r.middle_chars
        assert {r.prefix_chars, end} <= cuts
        start, middle, rest = text[:r.prefix_chars], text[r.prefix_chars:end], text[end:]
        assert r.output == (f"<P>{start}<S>{rest}<M>{middle}" if r.form == "psm" else f"<S>{rest}<P>{start}<M>{middle}")


def plain_phrases(rows: list, longest: int, least: int, inside: int, top: int) -> list:
    """All phrases by counting every word sequence in memory."""
    counts, words = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(found[i:i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, count in counts.items():
        often = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in often.items():
            around = max((b for q, b in often.items() if len(q) > len(p)
                          and any(q[i:i + len(p)] == p for i in range(len(q)))), default=0)
            if 100 * around < inside * a:
                cut = min((10**6 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-cut[0], -a, " ".join(p).encode(), count[p[:cut[1]]], count[p[cut[1]:]]))
        out += [(lang, i, p.decode(), -a, l, r, words[lang], -s)
                for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("longest, top", [(2, 2000), (3, 2000), (4, 15)])
def test_phrases_equal_a_count_in_memory(spark, longest, top):
    draw = random.Random(4)
    vocabulary = ["Red", "red", "fox", "é", "is", "\x1cq", '"', "a" * 40, "of", "of"]
    rows = [(draw.choice(["en", "de", None]), "".join(draw.choice(vocabulary) + draw.choice([" ", " ", " ", "\t", ". ", "\n"])
                                                      for _ in range(80))) for _ in range(30)]
    rows += [("en", None), ("fr", ""), ("en", " .\n"), *[("en", "the same row")] * 12]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "lang string, text string, rank int").repartition(5)
    got = phrases.mine_phrases(docs, longest=longest, least=4, top=top).collect()
    assert sorted(map(tuple, got)) == plain_phrases(rows, longest, 4, 50, top)


def test_phrases_do_not_depend_on_buckets_or_on_how_often_stripes_are_written():
    import pyarrow as pa
    rows = [("en", " ".join(random.Random(i).choices("abcde", k=50))) for i in range(40)]
    batch = pa.record_batch([pa.array(c) for c in zip(*rows)], ["lang", "text"])

    def merged(buckets, most_words):
        found = pa.Table.from_batches(phrases.count_texts([batch], 3, buckets, most_words))
        total = collections.Counter()
        for bucket in set(found["bucket"].to_pylist()):
            part = found.filter(pa.compute.equal(found["bucket"], bucket))
            for r in phrases.merge_stripes((pa.scalar("en"),), part, 3).to_pylist():
                total[r["prefix"], r["next"]] += r["count"]
        return total

    assert merged(1, 10**6) == merged(7, 100) and merged(1, 10**6)[None, None] == 2000


def test_no_texts_give_no_phrases(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
