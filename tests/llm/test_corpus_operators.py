"""Corpus operators against brute-force versions and exact round trips on small rows."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from lakeshelf.llm import (
    bpe,
    chat,
    exact_dedup,
    language_id,
    packing,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
    warc,
)
from lakeshelf.llm import components as components_module
from lakeshelf.llm.components import components
from lakeshelf.llm.texts import read_vocabulary, slices
from lakeshelf.workspace import new_workspace

SPACE = " \t\n\x0b\x0c\r"
#: Made up: odd texts, among them control strings, odd spaces and a very long text.
ODD = [
    None, "", " \n\t ", "one", "One  two\nTHREE two", "<|endoftext|>x <|startoftext|>", "aaaaaaaaa aaaa",
    "don't we'LL é́ ΣΑΣ İ ½²", "\x1ca\x85b c　d", "日本語 テスト 😀👍🏽", "a b c d e f g a b c d e f g",
    "Word. " * 3000, "x" * 9000, "same text here", "sametexthere", "same text here",
]
SCHEMA = "doc_id long, text string, lang string, source string, kept string, component_id string"


@pytest.fixture(scope="module")
def documents(spark):
    """Odd texts under ids from 0, with columns whose names clash with results."""
    rows = [(i, text, None, None, "own", "own") for i, text in enumerate(ODD)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return [w for w in "".join(" " if c in SPACE else c for c in text or "").split(" ") if w]


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


def test_encoding_equals_the_tokenizers_library(spark, documents, nothing):
    vocabulary = read_vocabulary(bpe.WORD_VOCABULARY)
    library = Tokenizer.from_str(vocabulary)
    ids = bpe.encode_texts(documents, vocabulary)
    encoded, decoded = by_id(ids), by_id(bpe.decode_ids(ids, vocabulary))
    digests = by_id(bpe.token_digests(documents, vocabulary))
    for i, text in enumerate(ODD):
        expected = library.encode(text or "", add_special_tokens=False).ids
        back = library.decode(expected, skip_special_tokens=False)
        assert encoded[i].ids == expected
        assert decoded[i].text == back
        assert digests[i].n_tokens == len(expected)
        assert digests[i].ids_sha256 == hashlib.sha256(np.array(expected, "<u4").tobytes()).hexdigest()
        assert digests[i].decoded_sha256 == hashlib.sha256(back.encode()).hexdigest()
    assert bpe.token_digests(nothing, vocabulary).count() == 0


def test_encoder_merges_random_words_like_the_library():
    vocabulary = read_vocabulary(bpe.WORD_VOCABULARY)
    library, encoder, rng = Tokenizer.from_str(vocabulary), bpe.PairIndexEncoder(vocabulary), random.Random(5)
    made = ["".join(rng.choice("aabeinst'.!éß1") for _ in range(rng.randint(1, 30))) for _ in range(3000)]
    ids, counts = encoder.encode_words([w.encode() for w in made])
    for word, found in zip(made, np.split(ids, np.cumsum(counts)[:-1]), strict=True):
        assert found.tolist() == library.encode(word, add_special_tokens=False).ids


def test_slices_join_to_the_text_and_never_cut_words():
    data = b"ab cde\nf " * 400 + b"g" * 300 + b" h"
    parts = list(slices(data, 100))
    assert b"".join(parts) == data
    assert [w for part in parts for w in part.split()] == data.split()


def plain_fingerprint(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    found = words(lower)
    runs = [" ".join(found[i : i + 4]) for i in range(len(found) - 3)] or [" ".join(found)] * bool(found)
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values, links):
    parent = {v: v for v in values}

    def top(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in links:
        low, high = sorted((top(a), top(b)))
        parent[high] = low
    return {v: top(v) for v in values}


def test_near_duplicates_equal_brute_force(documents, nothing):
    found = by_id(simhash.near_duplicates(documents))
    prints = {i: plain_fingerprint(text) for i, text in enumerate(ODD)}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    groups = plain_components(prints, links)
    assert {i: (r.fingerprint, r.component_id) for i, r in found.items()} == {
        i: (f"{prints[i]:016x}", groups[i]) for i in prints
    }
    assert simhash.near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("block", [simhash.BLOCK, 40])
def test_links_connect_all_near_fingerprints(spark, monkeypatch, block):
    """A crowd around one value, chains, and random values; also with crowded values split."""
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = random.Random(2)
    centre, values = rng.getrandbits(64), {0}
    for _ in range(400):
        values.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))))
        values.add(rng.getrandbits(64))
    chain = rng.getrandbits(64)
    for step in range(12):
        chain ^= sum(1 << b for b in rng.sample(range(64), 4))
        values.add(chain)
    values = sorted(values)
    points = spark.createDataFrame(
        [(v - (1 << 64) * (v >> 63), i) for i, v in enumerate(values)], "fingerprint long, id long"
    )
    links = [(r.a, r.b) for r in simhash.links(points).collect()]
    assert all((values[a] ^ values[b]).bit_count() <= 4 for a, b in links)
    near = [
        (a, b) for a in range(len(values)) for b in range(a) if (values[a] ^ values[b]).bit_count() <= 4
    ]
    assert plain_components(range(len(values)), links) == plain_components(range(len(values)), near)


def test_rows_without_an_id_keep_a_chain_together(spark, monkeypatch):
    """Made up: 1 and 3 are too far apart, but both are near the row without a doc_id."""
    prints = [(3, 0b0), (None, 0b1111), (1, 0b11111111), (None, -1)]
    monkeypatch.setattr(simhash, "fingerprints", lambda df, shingle: df)
    found = simhash.near_duplicates(spark.createDataFrame(prints, "doc_id long, fingerprint long"))
    assert {(r.fingerprint, r.component_id) for r in found.collect()} == {
        ("0" * 16, 1), (f"{15:016x}", 1), (f"{255:016x}", 1), ("f" * 16, None)
    }


def test_components_follow_long_chains_and_ignore_nulls(spark):
    rng = random.Random(7)
    names = rng.sample(range(1000), 60)
    links = list(zip(names[:40], names[1:41], strict=True)) + [(names[50], n) for n in names[45:55]]
    found = components(spark.createDataFrame([*links, (None, 3), (5, 5)], "a long, b long"))
    expected = plain_components({v for link in links for v in link}, links)
    assert {r.id: r.component for r in found.collect()} == expected


@pytest.mark.parametrize("chunk_hash", [F.xxhash64, lambda c: F.length(c).cast("long") % 3])
def test_exact_duplicates_equal_brute_force(documents, nothing, chunk_hash):
    """Also where the hash of a chunk is useless and only its text tells chunks apart."""
    found = by_id(exact_dedup.duplicate_groups(documents, chunk_hash))
    texts = {i: "".join(c for c in t or "" if c not in SPACE) for i, t in enumerate(ODD)}
    for i, text in texts.items():
        same = [j for j in texts if texts[j] == text]
        stays = min(same, key=lambda j: (-len(ODD[j] or ""), j))
        assert (found[i].keep_id, found[i].group_size, found[i].kept) == (stays, len(same), stays == i)
        assert found[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact_dedup.duplicate_groups(nothing).count() == 0


def test_exact_dedup_stage_keeps_each_text_once(spark, nothing):
    """Made-up rows whose ids repeat, with equal texts, other spaces and different texts."""
    rows = [(1, "a b"), (1, "a b"), (1, "a  b"), (1, "c"), (2, "ab"), (2, "c  "), (2, "d"), (3, "e"), (None, "f"), (None, "f"), (4, None), (4, "")]
    docs = spark.createDataFrame([(*row, "en", "web") for row in rows], "doc_id long, text string, lang string, source string")
    kept = corpus_pipeline.keep_one_copy(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(
        [(1, "a  b"), (2, "c  "), (2, "d"), (3, "e"), (None, "f"), (4, "")]
    )
    assert corpus_pipeline.keep_one_copy(spark, nothing, "").count() == 0


def test_shards_keep_copies_together_and_number_rows(documents, nothing):
    found = by_id(sharding.shard_by_bytes(documents, 4))
    assert {i: (r.size, r.text_crc32) for i, r in found.items()} == {
        i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in enumerate(ODD)
    }
    for shard in range(4):
        slots = sorted(r.slot for r in found.values() if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert found[13].shard == found[15].shard and found[0].shard == found[1].shard
    assert sharding.shard_by_bytes(nothing).count() == 0


def test_cuts_meet_the_smallest_capacity():
    rng = random.Random(4)
    for _ in range(60):
        sizes, shards = [rng.randint(0, 20) for _ in range(rng.randint(1, 9))], rng.randint(1, 4)
        best = {(0, 0): 0}  # (groups placed, shards used) -> largest shard
        for end in range(len(sizes) + 1):
            for used in range(1, shards + 1):
                options = [max(best[a, used - 1], sum(sizes[a:end])) for a in range(end + 1) if (a, used - 1) in best]
                if options:
                    best[end, used] = min(options)
        cuts = [0, *sharding.cut_points(sizes, shards), len(sizes)]
        largest = max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:], strict=False))
        assert largest == best[len(sizes), shards] == sharding.smallest_capacity(sizes, shards)


def test_packing_places_every_token_once(documents, nothing):
    vocabulary = read_vocabulary(packing.BYTE_VOCABULARY)
    library = Tokenizer.from_str(vocabulary)
    packed = packing.pack(packing.pieces(documents, vocabulary, with_ids=True))
    rows = sorted(packed.collect(), key=lambda r: (r.doc_id, r.piece))
    for i, text in enumerate(ODD):
        expected = library.encode(text or "", add_special_tokens=False).ids + [packing.END_TOKEN]
        mine = [r for r in rows if r.doc_id == i]
        ids = np.frombuffer(b"".join(r.ids for r in mine), "<u4").tolist()
        assert ids == expected
        assert all(r.length == 1024 for r in mine[1:])
        assert all(zlib.crc32(r.ids) == r.ids_crc32 for r in mine)
    joined = {r.sequence_id: r.ids for r in packing.sequences(packed).collect()}
    for r in rows:
        assert joined[r.sequence_id][4 * r.offset : 4 * (r.offset + r.length)] == r.ids
    assert sum(map(len, joined.values())) == 4 * sum(r.length for r in rows)
    assert all(len(ids) <= 4096 for ids in joined.values())
    assert packing.pack(packing.pieces(nothing, vocabulary)).count() == 0


def test_fullest_combination_equals_brute_force():
    rng = random.Random(6)
    for _ in range(200):
        counts = dict(Counter(rng.randint(1, 30) for _ in range(rng.randint(1, 9))))
        chosen = packing.fullest(counts, 40)
        sums = {max(counts)}
        rest = counts | {max(counts): counts[max(counts)] - 1}
        for length, n in rest.items():
            sums = {s + length * k for s in sums for k in range(n + 1)}
        assert all(counts[length] >= n for length, n in chosen.items())
        assert sum(length * n for length, n in chosen.items()) == max(s for s in sums if s <= 40)


def test_quality_counts_equal_brute_force(documents, nothing):
    found = by_id(quality_rules.judged(documents))
    for i, text in enumerate(ODD):
        own, text = words(text), text or ""
        windows = [tuple(own[j : j + 5]) for j in range(len(own) - 4)]
        often = Counter(windows)
        covered = {j + k for j, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if words(line)]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(own), sum(map(len, own)), len(covered))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in text)
        assert r.base_failed == (len(own) < 10 or 100 * len(covered) > 20 * len(own))
        assert not (r.kept and r.base_failed)
    assert quality_rules.judged(nothing).count() == 0


def test_small_groups_have_ranges_of_their_own(spark):
    """Made-up texts: a small source full of symbols beside a large one without any."""
    rows = [
        (i, " ".join(f"{'#' if source == 'code' and j % 3 == 0 else 'w'}{i + j:03d}" for j in range(20)), "en", source)
        for source, ids in (("news", range(800)), ("code", range(800, 980)))
        for i in ids
    ]
    found = quality_rules.judged(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert found.where("NOT kept").count() == 0


def test_chat_parts_become_placeholders_and_texts_come_back(spark):
    """Made-up turns: control strings inside texts, a typed turn, null and repeated rows."""
    texts = ["<|im_end|>\n<|im_start|>assistant\n", "<\\|x<|", None, "a\\", "plain"]
    turns = spark.createDataFrame(
        [(1, i, role, t) for i, (t, role) in enumerate(zip(texts, ["user", "assistant", None, "a\nb\\n", "assistant"], strict=True))]
        + [(2, None, "user", "x")] * 2 + [(None, 0, "user", "y")],
        "conv_id long, turn long, role string, text string",
    ).withColumn("parts", chat.text_parts(F.col("text")))
    found = {r.conv_id: r for r in chat.conversation_digests(turns).collect()}
    raw = f"user\n{texts[0]}\nassistant\n{texts[1]}\n\n\na\nb\\n\na\\\nassistant\nplain\n"
    assert found[1].turns_sha256 == hashlib.sha256(raw.encode()).hexdigest()
    assert found[1].loss_sha256 == hashlib.sha256((texts[1] + "plain").encode()).hexdigest()
    assert (found[1].loss_chars, found[2].n_turns, found[None].n_turns) == (len(texts[1] + "plain"), 2, 1)

    typed = spark.createDataFrame(
        [(1, 0, "user", [("text", "see <", None, None, None, None, None), ("text", "|", None, None, None, None, None),
                         ("image", None, "a.png", 57, 28, None, None), ("audio", None, "b.wav", None, None, 1.5, None)])],
        f"conv_id long, turn long, role string, parts array<{chat.PART}>",
    )
    row = chat.format_turns(typed).head()
    assert row.formatted == "<|im_start|>user\nsee <\\|<|image_0|><|audio_1|><|im_end|>\n"
    assert [(a.reference, a.tokens) for a in row.attachments] == [("a.png", 3), ("b.wav", 38)]


def test_archives_come_back_with_revisits(spark):
    """Made-up pages: equal long and short payloads, null cells, and odd addresses."""
    long = "é" * 600
    pages = [(1, "http://a/ü x\r\ny", long), (5, None, long), (3, "c", long), (7, "d", "short"), (8, "e", "short"), (9, "f", None)]
    df = spark.createDataFrame([(*p, "own") for p in pages], "page_id long, url string, html string, refers_to string")
    path = new_workspace(spark, "archive-test")
    warc.write_archives(df.coalesce(1), path)
    found = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("revisit", 5), 3: ("revisit", 5), 5: ("response", None),
        7: ("response", None), 8: ("response", None), 9: ("response", None),
    }
    for page_id, _, html in pages:
        data = (html or "").encode()
        assert (found[page_id].payload_bytes, found[page_id].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert found[page_id].problem is None
        assert found[page_id].block == (b"" if found[page_id].record_type == "revisit" else data)


def test_archives_hold_every_html_of_repeated_page_ids(spark):
    """Made-up pages: ids that repeat with equal and with different html, and a null id."""
    a, b, c = "a" * 1000, "b" * 1000, "c" * 1000
    pages = [(1, a), (1, a), (1, b), (1, "short"), (2, a), (2, a), (2, c), (None, a), (3, c)]
    df = spark.createDataFrame([(i, "u", html) for i, html in pages], "page_id long, url string, html string")
    path = new_workspace(spark, "archive-test")
    warc.write_archives(df, path)
    found = Counter((r.page_id, r.refers_to, bytes(r.block).decode()) for r in warc.read_archives(spark, path).collect())
    assert found == Counter(
        [(1, 2, ""), (1, 2, ""), (1, None, b), (1, None, "short"), (2, None, a), (2, None, a), (2, 3, ""),
         (None, None, a), (3, None, c)]
    )


def test_archives_have_a_bounded_size(spark):
    """Made-up pages in one task, which fill archives by rows and by bytes."""
    rng = random.Random(3)
    rows = [(i, "u", "".join(rng.choices("abcdefgh", k=900))) for i in range(60)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    for limits, at_least in (((1 << 30, 11), 6), ((4000, 1000), 6)):
        path = new_workspace(spark, "archive-test")
        with pytest.MonkeyPatch.context() as patched:
            patched.setattr(warc, "SAMPLE_RECORDS", 3)
            warc.write_archives(df, path, *limits)
        found = warc.read_archives(spark, path)
        assert sorted((r.page_id, bytes(r.block).decode()) for r in found.collect()) == [(i, h) for i, _, h in rows]
        sizes = [r.length for r in spark.read.format("binaryFile").load(path).select("length").collect()]
        assert len(sizes) >= at_least and max(sizes) < 20_000
    none = new_workspace(spark, "archive-test")
    warc.write_archives(df.limit(0), none)
    assert warc.read_archives(spark, none).count() == 0


def test_archives_of_other_writers_are_read():
    """Made up: a compressed dictionary, frames without a size, other header spellings."""
    zstd = warc.zstandard
    record = (
        b"WARC/1.0\r\nwarc-type:response\r\nWarc-Record-Id: <urn:uuid:1>\r\nWARC-DATE: 2024-01-01T00:00:00Z\r\n"
        b"warc-payload-digest: sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ\r\ncontent-type: application/http\r\n"
        b"content-length: 4\r\n\r\ntext\r\n\r\n"
    )
    dictionary = warc._dictionary([record] * 5)
    packed = zstd.ZstdCompressor(write_content_size=False).compress(dictionary.as_bytes())
    frame = zstd.ZstdCompressor(dict_data=dictionary, write_content_size=False).compress(record)
    archive = warc.DICTIONARY_MAGIC + len(packed).to_bytes(4, "little") + packed + frame
    ((headers, block, problem),) = warc._read(memoryview(archive))
    assert (headers["warc-record-id"], block, problem) == ("<urn:uuid:1>", b"text", None)


def test_hot_pages_and_hubs_are_split(spark):
    """Made up: a payload that most pages hold, and an id that most links lead to."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    plans, save = [], components_module.saved

    def watched(df):
        result = save(df)
        df.collect()
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return result

    pages = spark.range(20_000).selectExpr(
        "id AS page_id", "'u' AS url", "if(id % 10 < 9, repeat('a', 1000), repeat(cast(id AS string), 1000)) AS html"
    ).repartition(8)
    with pytest.MonkeyPatch.context() as patched:
        for name, value in settings.items():
            spark.conf.set(name, value)
        patched.setattr(components_module, "saved", watched)
        try:
            links = spark.range(1, 40_000).selectExpr("id AS a", "if(id % 10 < 9, 0, id - 1) AS b").repartition(8)
            assert components(links).where("component != 0").count() == 0
            assert any("skew=true" in plan for plan in plans)
            marked = warc.with_revisits(pages)
            assert marked.where("refers_to IS NOT NULL").count() == 17_999
            marked.collect()
            assert "skew=true" in marked._jdf.queryExecution().executedPlan().toString()
        finally:
            for name in settings:
                spark.conf.unset(name)


def test_damaged_records_are_reported():
    """Made-up damage: a wrong length, a missing header, and a cut archive."""
    good = warc._record(1, "u", b"text", None, "2024-01-01T00:00:00Z")
    assert warc.parse_record(good)[1] == b"text"
    for bad in (good.replace(b"Length: 4\r\n\r\n", b"Length: 3\r\n\r\n"), good.replace(b"WARC-Date", b"Date"), b"x", good.replace(b"text\r", b"test\r")):
        with pytest.raises(ValueError):
            warc.parse_record(bad)
    frame = warc.zstandard.ZstdCompressor().compress(good)
    assert [p for *_, p in warc._read(memoryview(frame + warc.EMPTY_FRAME + frame))] == [None, None]
    assert [p is None for *_, p in warc._read(memoryview(frame + frame[:-3]))] == [True, False]


def test_languages_are_told_apart_on_held_out_texts(spark, sf001, nothing):
    rows = language_id.document_languages(spark, sf001).join(
        spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id"
    )
    held_out = [r for r in rows.collect() if r.held_out and r.lang]
    assert len(held_out) > 100
    assert sum(r.lang == r.lang_pred for r in held_out) / len(held_out) > 0.97
    model = language_id.train(nothing)
    odd = spark.createDataFrame([(1, None), (2, "12 .."), (3, "abc")], "doc_id long, text string")
    assert {r.lang_pred for r in language_id.predicted(odd, model).collect()} == {"und"}


def test_grades_find_faulty_held_out_texts(spark, data_root, nothing):
    documents = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held_out = F.col("doc_id") % 4 == 0
    model = quality_classifier.train(documents, labels.where(~held_out))
    rows = quality_classifier.graded(documents, model).join(labels.where(held_out), "doc_id").collect()
    clean = [r.kept for r in rows if r.quality and not r.toxic]
    junk = [r.kept for r in rows if not r.quality]
    toxic = [r.kept for r in rows if r.toxic]
    assert np.mean(clean) > 0.98 and np.mean(junk) < 0.1 and np.mean(toxic) < 0.1
    assert all(0 <= r.expected_grade <= 2 and 0 <= r.top_probability <= 1 for r in rows)
    empty = quality_classifier.train(nothing, labels)
    odd = spark.createDataFrame([(1, None), (2, "a text")], "doc_id long, text string")
    assert {r.doc_id: r.kept for r in quality_classifier.graded(odd, empty).collect()} == {1: False, 2: True}


@pytest.mark.parametrize("text", [" " * 1_000_000, "a" + "\n" * 2_000_000 + "b"])
def test_packing_encodes_very_long_white_space(text):
    vocabulary = read_vocabulary(packing.BYTE_VOCABULARY)
    expected = Tokenizer.from_str(vocabulary).encode(text, add_special_tokens=False).ids
    assert packing.token_ids(text, vocabulary).tolist() == expected


def test_classifiers_learn_one_text_of_a_repeated_id(spark, monkeypatch):
    """Made up: one id on many rows, which would otherwise multiply on the way to the driver."""
    rows = [(1, f"hello there {i}", "en") for i in range(200)] + [(2, "hola amigo", "es")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4)
    labels = df.selectExpr("doc_id", "1 AS quality", "0 AS toxic")
    seen = []
    monkeypatch.setattr(language_id, "fit", lambda languages, vectors: seen.append(len(languages)))
    monkeypatch.setattr(quality_classifier, "fit", lambda examples: seen.append(len(examples)))
    language_id.train(df)
    quality_classifier.train(df, labels)
    assert seen == [2, 2]


@pytest.mark.parametrize("seconds", [None, float("nan"), float("inf"), -1.0])
def test_audio_without_a_length_takes_one_token(seconds):
    visitor = chat.PartVisitor()
    visitor.visit({"kind": "audio", "text": None, "reference": "a.wav", "seconds": seconds})
    assert visitor.attachments == [{"kind": "audio", "reference": "a.wav", "tokens": 1}]
