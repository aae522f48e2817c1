"""Token ids, packed files, archives, mixing, fingerprints and transcripts on small made-up rows."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from threadloom.llm import bpe_transducer, shared_files, source_mixing, token_store, transcripts, web_archive, winnowing
from threadloom.llm.jobs import word_vocabulary
from threadloom.llm.token_words import SliceEncoder, WordVocabulary


@pytest.fixture(scope="module")
def definition():
    return word_vocabulary()


def odd_texts(seed=1, n=300):
    """Random characters of many scripts with blanks, apostrophes and special strings among them."""
    rng = random.Random(seed)
    pool = [*map(chr, range(0x250)), *"ΣςΑ日本ﬁǅ٠Ⅷ́̈ 　\U0001f600", *["'s", "'LL", " ", "<|endoftext|>", "the"] * 8]
    texts = ["".join(rng.choices(pool, k=rng.randint(0, 60))) for _ in range(n)]
    return [None, "", " \n ", "ΑΣ ΑΣ.", "J̌ İI", "a" * 3000, "word " * 50_000, *texts, *texts[:5]]


def frame(spark, texts, name="text"):
    return spark.createDataFrame(list(enumerate(texts)), f"doc_id long, {name} string")


@pytest.mark.parametrize("lexicon", [1, 400])
def test_ids_and_text_equal_the_library(spark, definition, lexicon):
    library = Tokenizer.from_str(definition)
    texts = odd_texts()
    ids = bpe_transducer.encode_texts(frame(spark, texts), definition, lexicon=lexicon)
    for r in bpe_transducer.decode_ids(ids, definition).collect():
        want = library.encode(r.text or "", add_special_tokens=False).ids
        assert r.token_ids == want, r.text
        assert r.decoded == library.decode(want, skip_special_tokens=False)


def test_encoding_an_empty_table(spark, definition):
    ids = bpe_transducer.encode_texts(frame(spark, []), definition)
    assert bpe_transducer.decode_ids(ids, definition).collect() == []


def test_transducer_finds_its_words_alone_and_shares_endings(tmp_path):
    words = {w.encode(): [i, len(w)] for i, w in enumerate(
        [a + b for a in ("walk", "talk", "stalk", "é") for b in ("", "s", "ed", "ing")])}
    built = bpe_transducer.WordTransducer.compile(words)
    assert len(built.parts["final"]) < sum(map(len, words)) / 3
    path = tmp_path / "words"
    path.write_bytes(built.to_bytes())
    mapped = bpe_transducer.WordTransducer.map_file(str(path))
    asked = [*words, b"", b"wal", b"walke", b"walkings", b"x"]
    places = mapped.places(asked).tolist()
    starts, ids = mapped.parts["starts"], mapped.parts["ids"]
    assert [ids[starts[p]:starts[p + 1]].tolist() for p in places[:len(words)]] == list(words.values())
    assert places[len(words):] == [-1] * 5


@pytest.mark.parametrize("bits", [1, 7, 8, 16, 17, 32])
def test_packed_ids_can_be_read_anywhere(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 10_001)
    file = token_store.TokenFile(b"".join(token_store.file_parts(np.arange(3), [1, 0, 10_000], ids, bits, 1000)))
    assert len(file.data) <= 10_001 * bits / 8 + 11
    for first, last in ((0, 0), (0, 10_001), (999, 1001), (5000, 9999)):
        assert (file.ids(first, last) == ids[first:last]).all()
    assert [len(file.document(i)) for i in range(3)] == [1, 0, 10_000]


def test_token_files_hold_all_documents_in_order(spark, definition):
    library = Tokenizer.from_str(definition)
    rows = [(i * 7 % 1009 - 50, t) for i, t in enumerate(odd_texts(2))] + [(None, "no id")]
    files = token_store.write_tokens(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), definition,
                                     end_id=2, file_ids=2000)
    assert files.count() > 3
    found = {r.doc_id: r[1:] for r in token_store.read_documents(files).collect()}
    start = 0
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert found[i] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_no_token_files_for_an_empty_table(spark, definition):
    assert token_store.read_documents(token_store.write_tokens(frame(spark, []), definition)).collect() == []


@pytest.mark.parametrize("least", [0, 5])
def test_archives_give_back_every_page(spark, least):
    """Made-up pages: equal, empty, null and long ones, with odd addresses."""
    pages = [(9, "http://a.example/x y\n", "same"), (3, None, "same"), (5, "http://b.example", ""), (6, None, None),
             (7, "u", "é" * 10_000), (8, "u", "é" * 10_000)] + [(100 + i, f"http://c.example/{i}", f"<p>{i}</p>" * 30) for i in range(200)]
    archives = web_archive.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"),
                                          least_revisit=least, archive_bytes=2000)
    first = {}
    for page, _, html in sorted(pages, key=lambda p: p[0]):
        first.setdefault(html or "", page)
    found = {r.page_id: r[1:] for r in web_archive.read_archives(archives).collect()}
    for page, _, html in pages:
        payload = (html or "").encode()
        original = first[html or ""] if len(payload) >= least else page
        assert found[page] == (len(payload), web_archive.payload_digest(payload),
                               "response" if original == page else "revisit", None if original == page else original)
    content = shared_files.read_all(archives.first().file)
    assert int.from_bytes(content[:4], "little") == web_archive.DICTIONARY_FRAME


def test_no_archives_for_an_empty_table(spark):
    assert web_archive.read_archives(web_archive.write_archives(
        spark.createDataFrame([], "page_id long, url string, html string"))).collect() == []


def test_apportionment_equals_awarding_seats_one_by_one(spark):
    rng, rows, want = random.Random(4), [], {}
    for group in range(30):
        votes = [rng.choice([0, 1, 5, 5, 17, 1000, rng.randint(1, 10**6)]) for _ in range(rng.randint(1, 12))]
        seats, won = rng.randint(0, 200), [0] * len(votes)
        for _ in range(seats if sum(votes) else 0):
            won[max(range(len(votes)), key=lambda i: (votes[i] / (2 * won[i] + 1), -i))] += 1
        rows += [(group, i, v, seats) for i, v in enumerate(votes)]
        want |= {(group, i): w for i, w in enumerate(won)}
    got = source_mixing.apportion(spark.createDataFrame(rows, "g int, p int, v long, n long"), ["g"], ["p"], "v", "n", "won")
    assert {(r.g, r.p): r.won for r in got.collect()} == want


def test_mix_meets_capped_targets(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "b", "b", "b", "c", "c", None]), "w " * rng.randint(0, 60)) for i in range(2000)]
    rows += [(3000, "c", None), (3001, "tiny", "x y"), (3002, "blank", "  ")]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("size", F.lit("old"))
    mixes = [source_mixing.mix_sources(df.repartition(n), block=16, shard_words=5000).toPandas() for n in (1, 7)]
    assert mixes[0].sort_values("doc_id").taken.tolist() == mixes[1].sort_values("doc_id").taken.tolist()
    mix = mixes[0]
    assert (mix.taken <= 3 * mix["size"]).all()
    total = mix.groupby(mix.source.fillna("")).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert ((total.taken - total.target).abs() <= 16).all()
    assert total.target.sum() == pytest.approx(total["size"].sum())
    assert total.target["tiny"] == 6 and total.target["blank"] == 0
    copies = source_mixing.mixed_documents(df, block=16).groupBy("doc_id").count().collect()
    assert max(r["count"] for r in copies) <= 3


def test_mixing_an_empty_table(spark):
    assert source_mixing.mix_sources(spark.createDataFrame([], "doc_id long, source string, text string")).collect() == []


def test_winnowing_equals_brute_force(spark):
    texts = [None, "", "  ", "one", "日本語のテキスト", "a b c d e f g h i j k", " ".join(str(i % 7) for i in range(400)),
             " ".join(str(i * i % 101) for i in range(300))]
    df = frame(spark, texts)
    hashes = winnowing.gram_hashes(F.coalesce("text", F.lit("")))
    for r in df.select("text", hashes.alias("all"), winnowing.fingerprint(F.col("text")).alias("kept")).collect():
        want = []
        for end in range(len(r["all"])):
            smallest = min(r["all"][max(0, end - winnowing.WINDOW + 1):end + 1])
            if smallest not in want:
                want.append(smallest)
        assert r.kept == want
        repeated = [h >> winnowing.POSITION_BITS for h in r["all"]]
        for end in range(winnowing.WINDOW - 1, len(repeated)):  # of equal hashes the rightmost is kept
            window = repeated[end - winnowing.WINDOW + 1:end + 1]
            place = max(i for i, h in enumerate(window) if h == min(window)) + end - winnowing.WINDOW + 1
            assert r["all"][place] in r.kept


def test_grams_begin_at_every_character(spark):
    gram = winnowing.GRAM
    texts = ["", "one", "x" * gram, "internationalisation considerations", "日本語😀のテキスト", "កម្ពុជាភាសាខ្មែរ",
             "".join(chr(97 + i * i % 23) for i in range(2 * winnowing.PIECE + 9))]
    grams = [[t[i:i + gram] for i in range(max(1, len(t) - gram + 1))] if t else [] for t in texts]
    hashed = dict(spark.createDataFrame([(g,) for g in {g for gs in grams for g in gs}], "g string").select(
        "g", F.xxhash64(F.encode("g", "UTF-32"))).collect())
    found = frame(spark, texts).orderBy("doc_id").select(winnowing.gram_hashes(F.col("text")).alias("all"),
                                                        winnowing.fingerprint(F.col("text")).alias("kept")).collect()
    for r, gs in zip(found, grams):
        assert [e >> winnowing.POSITION_BITS for e in r["all"]] == [hashed[g] >> winnowing.POSITION_BITS for g in gs]
        ends = range(len(gs))
        assert r.kept == list(dict.fromkeys(min(r["all"][max(0, e - winnowing.WINDOW + 1):e + 1]) for e in ends))


def test_edits_inside_long_words_change_the_fingerprint(spark):
    pair = [("internationalisation considerations notwithstanding", "international considered notwithheld")]
    prints = [winnowing.fingerprint(F.col(c)) for c in "ab"]
    assert spark.createDataFrame(pair, "a string, b string").select(winnowing.likeness(*prints)).first()[0] < 1


def test_likeness_of_fingerprints(spark):
    words = [str(i * i % 1013) for i in range(600)]
    pairs = [("", None), ("a b", "a b"), (" ".join(words), " ".join(words[:400])), (" ".join(words), "x y z")]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = [r[0] for r in df.select(winnowing.likeness(winnowing.fingerprint(F.col("a")), winnowing.fingerprint(F.col("b")))).collect()]
    assert got[:2] == [1.0, 1.0] and 0.5 < got[2] < 0.85 and got[3] == 0


def test_roles_are_recovered_where_markers_are_missing(spark):
    """Made-up dialogues: short questions and long answers, one turn in six without its marker."""
    rng, rows = random.Random(6), []
    for i in range(300):
        turns, lines = [], []
        for k in range(rng.randint(2, 8)):
            role = ("user", "assistant")[k % 2]
            text = "\n".join(" ".join(["word"] * (rng.randint(2, 8) if role == "user" else rng.randint(40, 90)))
                             for _ in range(rng.randint(1, 3)))
            turns.append((role, text))
            lines.append(("" if rng.random() < 1 / 6 else {"user": "Human: ", "assistant": "**Bot:** "}[role]) + text)
        rows.append((i, "\n\n".join(lines), turns))
    df = spark.createDataFrame(rows + [(900, None, None), (901, " \n", []), (902, "no marker", [("narrator", "x")])],
                               "id long, text string, turns array<struct<role string, text string>>")
    model = transcripts.fit_roles(df.where("id < 200 OR id >= 900"))
    parsed = {r.id: r for r in transcripts.parse_transcripts(df.drop("turns").withColumn("chat", F.lit(1)), model).collect()}
    exact = [[tuple(t) for t in parsed[i].turns] == turns for i, _, turns in rows[200:]]
    assert np.mean(exact) > 0.95
    assert parsed[900].turns == [] and parsed[901].chat == ""
    assert len(parsed[902].turns) == 1


def test_markers_alone_suffice_without_training(spark):
    empty = spark.createDataFrame([], "text string, turns array<struct<role string, text string>>")
    turns = transcripts.parse_transcript(transcripts.fit_roles(empty), "User: hi\nAI: hello\nthere\nUser: bye")
    assert [t["role"] for t in turns] == ["user", "assistant", "user"]
    assert transcripts.render_chat(turns[:1]) == "<|user|>\nhi\n<|end|>\n"


def test_vocabulary_splits_like_the_library(definition):
    vocabulary = WordVocabulary(definition)
    for code in [*range(0x250), 0x3A3, 0x65E5]:
        text = f"a{chr(code)}1{chr(code)}. {chr(code)}"
        assert SliceEncoder(vocabulary).encode(pa.array([text])).ids.tolist() == vocabulary.tokenizer.encode(text, add_special_tokens=False).ids, hex(code)


def test_vocabulary_path_comes_from_the_environment():
    assert word_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) == word_vocabulary()


def test_slices_share_pieces_and_texts_may_mix(definition):
    """Texts of plain characters, special strings, unusual white space and null, in slices that outgrow the kept pieces."""
    vocabulary = WordVocabulary(definition)
    encoder = SliceEncoder(vocabulary, most_pieces=50)
    texts = odd_texts(5) + ["a\x1cb", "a\x85b", "a\xa0b c", " lead", "trail ", "\u2003x\u3000", "é İ ß", "a<|endoftext|>b the"]
    for first in range(0, len(texts), 40):
        part = texts[first:first + 40]
        table = encoder.encode(pa.array(part, pa.string()))
        for text, start, size in zip(part, table.starts, table.sizes):
            assert table.ids[start:start + size].tolist() == vocabulary.tokenizer.encode(text or "", add_special_tokens=False).ids, text
