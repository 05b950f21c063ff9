"""Corpus operators on small rows, compared with plain Python; all texts are made up."""

import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

import corpus_pipeline
from riftlens.llm import decontamination, language, lines, mixing, neighbours, pages, sharding, simhash, tokens, toxicity

SCHEMA = "doc_id long, text string, source string, lang string, _row string, shard_name string"
DRAW = random.Random(7)
WORDS = ["".join(DRAW.choices("abcdefghij", k=5)) for _ in range(400)]


def sentence(n):
    return " ".join(DRAW.choices(WORDS, k=n))


COPY = "\n".join(sentence(12) for _ in range(6))
LONG = "\n".join(sentence(40) for _ in range(400))
ODD = [(1, COPY), (2, sentence(30) + "\n" + COPY), (3, None), (4, ""), (5, " \n\n "), (6, "one"), (7, LONG), (8, COPY.upper()),
       (9, LONG + " end"), (9, LONG + " end"), (None, sentence(20)), (10, "\u00a0\u2003 \U0001f600"), (11, "x\n" * 70), *[(20 + i, sentence(25)) for i in range(40)]]


@pytest.fixture(scope="module")
def odd(spark):
    # '_row' and 'shard_name' stand for columns that happen to clash with other names.
    return spark.createDataFrame([(i, t, None if n % 7 == 0 else f"s{n % 3}", "en", "x", None) for n, (i, t) in enumerate(ODD)], SCHEMA).repartition(3).cache()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_mix_meets_targets(spark, odd):
    rows = spark.createDataFrame([(i, f"s{i % 4}" if i % 4 else None, i % 50) for i in range(4000)], "doc_id long, source string, size long")
    got = mixing.fair_queue(rows, bucket_rows=100).collect()
    taken, sizes = Counter(), Counter()
    for r in got:
        taken[r.source] += r.size
        sizes[r.source] = r.source_size, r.target
    total = sum(i % 50 for i in range(4000))
    assert sum(t for _, t in sizes.values()) == pytest.approx(1.5 * total)
    assert all(abs(taken[s] - t) <= 25 and t <= 2 * size for s, (size, t) in sizes.items())
    assert [r.finish_time for r in got] == sorted(r.finish_time for r in got)
    assert mixing.fair_queue(rows.limit(0)).count() == 0
    assert mixing.resampled(odd).columns == odd.columns


def brute_mix(rows, weights=(5, 2, 1), share=1.5, passes=2):
    """Words taken of each row by one queue, in plain Python; ``rows`` are (draw, row, source, size)."""
    sources = sorted({r[2] for r in rows}, key=lambda s: (s is None, s or ""))
    sizes = {s: sum(r[3] for r in rows if r[2] == s) for s in sources}
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sources)}
    targets, left, open_ = {}, share * sum(sizes.values()), set(sources)
    while full := {s for s in open_ if left * weight[s] / sum(weight[x] for x in open_) > passes * sizes[s]}:
        targets |= {s: passes * sizes[s] for s in full}
        open_ -= full
        left -= sum(passes * sizes[s] for s in full)
    targets |= {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
    queue = []
    for s in sources:
        before = 0
        for n in range(passes):
            for draw, row, _, size in sorted(r for r in rows if r[2] == s):
                if size or not n:
                    queue.append(((before + size / 2) / targets[s] if targets[s] else 0.0, draw, row, n, size))
                before += size
    taken, total = Counter(), 0
    for _, _, row, _, size in sorted(queue):
        if total + size / 2 > sum(targets.values()) + 1e-6:
            break
        taken[row] += size
        total += size
    return targets, taken


def test_mix_equals_one_queue(spark):
    rows = [(None if i % 3 == 0 else i // 4, [None, "a", "b", "c", "c", "c"][i % 6], DRAW.choice([0, 1, 7, 30, 400]), i, DRAW.getrandbits(60)) for i in range(900)]
    frame = spark.createDataFrame([*rows, (7, "empty", None, 900, 5)], "doc_id long, source string, size long, row long, draw long")
    targets, taken = brute_mix([(draw, row, source, size) for _, source, size, row, draw in rows] + [(5, 900, "empty", 0)])
    got, by_source = Counter(), {}
    for r in mixing.fair_queue(frame, bucket_rows=50).collect():
        got[r.row] += r.size
        by_source[r.source] = r.target
    assert +got == +taken and by_source == pytest.approx(targets)


def test_mix_of_a_table_with_repeated_ids(spark, odd, tmp_path):
    odd.write.parquet(f"{tmp_path}/documents.parquet")
    got = mixing.mix_documents(spark, str(tmp_path)).collect()
    assert Counter((r.doc_id, r.size) for r in got) == Counter((i, len(words(t))) for i, t in ODD)
    assert all(r.taken in (0, r.size, 2 * r.size) for r in got) and sum(r.taken for r in got) > 0
    clash = odd.selectExpr("*", "1 pass", "2 ends", "3 source_of_end", "4 _key")
    for step in (mixing.resampled, simhash.one_of_each, lambda d: decontamination.without_items(d, odd.selectExpr("doc_id item_id", "text").limit(0))):
        result = step(clash)
        assert result.columns == clash.columns and {tuple(r) for r in result.select("pass", "ends", "source_of_end", "_key").collect()} == {(1, 2, 3, 4)}


def test_large_draws_follow_the_same_law():
    draw = np.random.default_rng(2)
    exact = [np.bincount([sharding.hypergeometric(draw, 30, 50, 20, most) for _ in range(20_000)], minlength=21) / 20_000 for most in (10**9, 0)]
    assert np.abs(exact[0] - exact[1]).max() < 0.02
    assert [sharding.hypergeometric(draw, *x, 0) for x in ((5, 0, 3), (0, 5, 3), (4, 4, 8))] == [3, 0, 4]
    counts = np.array([5, 0, 17, 80])
    matrix = sharding.communication_matrix(counts, 7, 1, most=0)
    assert (matrix.sum(axis=1) == counts).all() and sorted(matrix.sum(axis=0)) == [14] * 3 + [15] * 4
    assert sharding.communication_matrix(np.full(8, 10**9), 3, 1).sum() == 8 * 10**9


def test_shards_keep_other_columns(spark, odd):
    got = sharding.shard_rows(odd.selectExpr("*", "'old' shard", "'old' slot"), 4)
    assert got.columns == [*odd.columns, "shard", "slot"]
    rows = got.collect()
    assert {r._row for r in rows} == {"x"} and Counter(r.text for r in rows) == Counter(t for _, t in ODD)


def test_shards_are_exact(spark, odd):
    got = sharding.shard_rows(spark.range(1003).withColumnRenamed("id", "doc_id"), 10, part_rows=100).collect()
    by = {s: sorted(r.slot for r in got if r.shard == s) for s in range(10)}
    assert sorted(r.doc_id for r in got) == list(range(1003))
    assert all(slots == list(range(len(slots))) and len(slots) in (100, 101) for slots in by.values())
    counts = np.array([5, 0, 17, 80])
    matrix = sharding.communication_matrix(counts, 7, 1)
    assert (matrix.sum(axis=1) == counts).all() and sorted(matrix.sum(axis=0)) == [14] * 3 + [15] * 4
    assert sharding.shard_rows(odd.limit(0)).count() == 0


def brute_fingerprint(text):
    w = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(w[i: i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_matches_brute_force(spark, odd):
    docs = odd.where("doc_id is not null").dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("key"), "text")
    got = {r.key: (r.fingerprint % (1 << 64), r.component) for r in simhash.near_duplicates(docs).collect()}
    prints = {i: brute_fingerprint(t) for i, t in ODD if i}
    assert {k: f for k, (f, _) in got.items()} == prints
    root = {i: i for i in prints}
    for _ in prints:
        root = {i: min(root[j] for j in prints if bin(prints[i] ^ prints[j]).count("1") <= 2) for i in prints}
    assert {k: c for k, (_, c) in got.items()} == root
    kept = simhash.one_of_each(odd)
    assert kept.columns == odd.columns and Counter(r.doc_id for r in kept.collect())[9] <= 1


def test_linking_finds_every_near_pair(spark):
    draw = np.random.default_rng(3)
    base = draw.integers(0, 1 << 63, 300, dtype=np.uint64)
    prints = np.unique(np.concatenate([base, *[base[:100] ^ (np.uint64(1) << draw.integers(0, 64, 100).astype(np.uint64)) for _ in range(6)]]))
    rows = spark.createDataFrame([(int(f), i) for i, f in enumerate(prints.view(np.int64))], "fingerprint long, first long")
    got = {r.a: r.b for r in simhash.components(simhash.linked(rows)).collect()}
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 2
    root = np.arange(len(prints))
    for _ in range(30):
        root = np.array([root[n].min() for n in near])
    assert [got.get(i, i) for i in range(len(prints))] == root.tolist()


def brute_lines(docs, least):
    first, found, gone = {}, [], {}
    for d, text in docs:
        ls = text.split("\n")
        sizes = [max(1, len(words(x))) for x in ls]
        for i in range(len(ls)):
            for j in range(i, len(ls)):
                if sum(sizes[i: j + 1]) >= least:
                    first.setdefault(tuple(ls[i: j + 1]), (d, i))
                    found.append((d, i, j, tuple(ls[i: j + 1])))
                    if sum(sizes[i: j + 1]) >= 2 * least:
                        break
    for d, i, j, key in found:
        if first[key] != (d, i):
            where, start = first[key]
            gone.setdefault(d, set()).update(range(max(i, start + len(key)) if where == d else i, j + 1))
    return {d: "\n".join(x for i, x in enumerate(t.split("\n")) if i not in gone.get(d, ())) for d, t in docs}


def test_repeated_lines_match_brute_force(spark, odd):
    pool = [sentence(DRAW.randint(1, 9)) for _ in range(25)]
    docs = [(i, "\n".join(DRAW.choices(pool, k=DRAW.randint(1, 12)))) for i in range(60)]
    docs += [(60 + i, "\n".join([sentence(4), *docs[i][1].split("\n")])) for i in range(20)]
    rows = spark.createDataFrame(docs, "doc_id long, text string")
    assert {r.doc_id: r.text for r in lines.without_repeats(rows, 12).collect()} == brute_lines(docs, 12)
    got = {r.doc_id: r for r in lines.without_repeats(odd).collect()}
    assert got[1].removed_lines == 0 and got[2].removed_lines == 6 and got[3].text is None and got[11].removed_lines > 0
    same = spark.createDataFrame([(1, "\n".join(["one two three four five six"] * 30))], "doc_id long, text string")
    assert [(r.removed_lines, len(r.text.split("\n"))) for r in lines.without_repeats(same).collect()] == [(21, 9)]  # 54 words stay


def test_neighbours_match_brute_force(spark):
    x = np.random.default_rng(5).normal(size=(900, 12))
    x[7] = x[8]
    bad = [(1000, None), (1001, [0.0] * 12), (1002, [float("nan")] * 12), (1003, [None] * 12), (1004, [1.0])]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + bad, "vec_id long, vector array<double>")
    got = {}
    for r in neighbours.nearest(rows, F.col("vec_id") % 50 == 7, k=5, window=128).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q, found in got.items():
        d = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        d[q] = np.inf
        hits += len(set(np.lexsort((np.arange(900), d))[:5].tolist()) & set(found))
    assert len(got) == 18 and got[7][0] == 8 and hits >= 0.9 * 90
    assert neighbours.nearest(rows.limit(0), F.lit(True)).count() == 0
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    along = cells[np.argsort(neighbours.hilbert_keys(cells, 3))]
    assert (np.abs(np.diff(along, axis=0)).sum(axis=1) == 1).all()


def test_neighbours_are_found_in_tables_of_many_windows(spark):
    x = np.random.default_rng(9).normal(size=(12_000, 32))
    rows = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, vector array<double>")
    got = {(r.query_id, r.vec_id) for r in neighbours.nearest(rows, F.col("vec_id") % 200 == 0, window=32).collect()}
    distances = {q: ((x - x[q]) ** 2).sum(axis=1) for q in range(0, len(x), 200)}
    nearest = {(q, int(v)) for q, d in distances.items() for v in np.argsort(d)[1:11]}
    assert len(got & nearest) >= 0.9 * len(nearest)


def test_benchmark_items_are_found(spark, odd):
    item = sentence(40)
    edited = " ".join("changed" if i % 6 == 5 else w for i, w in enumerate(item.split()))
    docs = spark.createDataFrame([(1, f"{sentence(50)} {item.upper()}, {sentence(9)}"), (2, f"{sentence(5)} {edited}"), (3, sentence(300)), (4, None), (5, "")], "key long, text string")
    items = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "too short")], "item_id long, text string")
    got = {(r.key, r.item_id): r.score for r in decontamination.contaminated(docs, items).collect()}
    assert set(got) == {(1, 1), (2, 1)} and got[1, 1] == 1 and 0.6 < got[2, 1] < 1
    assert decontamination.contaminated(docs, items.limit(0)).count() == 0
    assert decontamination.without_items(odd, items).count() == odd.count()


@pytest.mark.parametrize("beside_copy", [False, True])
def test_long_items_are_found_after_even_edits(spark, beside_copy):
    item = " ".join(DRAW.sample(WORDS, 59))
    edited = " ".join(f"changed{i}" if i % 5 == 4 else w for i, w in enumerate(item.split()))
    docs = spark.createDataFrame([(1, f"{sentence(20)} {edited} {sentence(20)}"), *[(2, item)] * beside_copy], "key long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    got = {r.key: r.score for r in decontamination.contaminated(docs, items).collect()}
    assert set(got) == ({1, 2} if beside_copy else {1})
    assert 0.6 < got[1] < 0.8


def test_templates_alone_match_nothing(spark):
    template = " ".join(DRAW.sample(WORDS, 30))
    items = [(i, " ".join([template, *(f"own{i}x{j}" for j in range(12))])) for i in range(60)] + [(100, "seven plain words make a short item")]
    texts = [template, items[7][1], f"{sentence(9)} {items[9][1]}", "seven plain words make one short item", "seven plain words make up two others"]
    docs = spark.createDataFrame(list(enumerate(texts)), "key long, text string")
    got = {(r.key, r.item_id): r.score for r in decontamination.contaminated(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert set(got) == {(1, 7), (2, 9), (3, 100)} and got[1, 7] == got[2, 9] == 1 and got[3, 100] == pytest.approx(5.5 / 7)


def test_short_items_and_unspaced_scripts(spark):
    chinese = "小猫在窗台上看着外面的雨慢慢落下"
    docs = spark.createDataFrame([(1, "So: blue lamps hum softly, always."), (2, "blue lamps never hum softly"), (3, f"昨天，{chinese}。然后"), (4, "a zebra"), (5, "zebras hum"),
                                  (6, "ยาวแมวนอน")], "key long, text string")
    items = spark.createDataFrame([(1, "Blue lamps hum softly"), (2, chinese), (3, "Zebra"), (4, "hum softly"), (5, "แมว")], "item_id long, text string")
    got = {(r.key, r.item_id): r.score for r in decontamination.contaminated(docs, items).collect()}
    assert got == dict.fromkeys([(1, 1), (3, 2), (4, 3), (1, 4), (2, 4), (6, 5)], 1.0)


def test_tokens_round_trip(spark, odd, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["a  b   c \n  d", " lead", "tail ", "don't stop.\n\nNow", None, "", "é ñ \u00a0 x", "one <|endoftext|> two", "a<|endoftext|>.\n<|endoftext|> b", LONG]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokens.write_tokens(rows, f"{tmp_path}/ids", path, shard_ids=50)
    tokenizer, start = Tokenizer.from_file(path), 0
    for r in tokens.read_tokens(spark, f"{tmp_path}/ids").orderBy("doc_id").collect():
        ids = np.array([*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 0], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    ids = np.random.default_rng(1).integers(0, 9, 1500)
    matrix = tokens.WaveletMatrix.build(ids, 4)
    assert (matrix.decode() == ids).all() and [matrix[i] for i in (0, 511, 512, 1499)] == ids[[0, 511, 512, 1499]].tolist()
    assert matrix.count(3, 700) == (ids[:700] == 3).sum() and matrix.find(3, 20) == np.flatnonzero(ids == 3)[20] and matrix.find(3, 1500) == -1


def test_tokens_encode_each_piece_once(monkeypatch):
    encoder = tokens.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["Blue lamps, blue.Lamps\nhum", None, "", "Caf\u00e9 \u201chum\u201d  so", "hum\u00a0 so \u3000 on\u2003 \n off", "\u732b on. \n\n\tOff ", "lamps <|endoftext|> , hum", "z" * 100]
    want = [np.array([*encoder.tokenizer.encode(t or "", add_special_tokens=False).ids, 0], encoder.kind).tobytes() for t in texts]
    assert encoder.encode(pa.array(texts), 0) == want
    asked, ids = [], encoder.ids
    monkeypatch.setattr(encoder, "ids", lambda new: asked.extend(new) or ids(new))
    assert encoder.encode(pa.array(texts[::-1]).slice(1), 0) == want[-2::-1] and not asked
    assert encoder.encode(pa.array(["Blue, lamps. Lamps", "z" * 100]), 0)[1] == want[-1] and asked == [" Lamps", "z" * 100]


def test_tokens_that_swallow_white_space(tmp_path):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.add_special_tokens([AddedToken("<mask>", lstrip=True, rstrip=True)])
    tokenizer.save(f"{tmp_path}/masks.json")
    texts = [" <mask>", " hum", "\nlamps<mask>", " blue", "so <mask> on"]
    encoder = tokens.WordEncoder(f"{tmp_path}/masks.json")
    assert encoder.encode(pa.array(texts), 0) == [np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 0], encoder.kind).tobytes() for t in texts]


def test_page_text(spark):
    page = ('<html><head><title>T</title></head><body><nav><a>Menu</a></nav><div class="x">Same on all</div><article><h1>Head &amp; more</h1><p>One\n two<br>three'
            '<p>Four <b>five</p><div class="comments"><p>Nice!</p></div><script>"<p>no</p>"</script></article><footer>End</footer></body></html>')
    plain = [f'<div class="top">Welcome to us</div><div class="body"><p>Story {i} {sentence(5)}</p></div>' for i in range(8)]
    rows = spark.createDataFrame([(0, "https://a.example/1", page), (1, None, None), (2, "x", ""), *[(10 + i, f"http://b.example/{i}", p) for i, p in enumerate(plain)]], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in pages.main_text(rows).collect()}
    assert got[0] == "Head & more\nOne two three\nFour five" and got[1] == got[2] == ""
    assert all(got[10 + i] == re.search("Story.*?(?=</p>)", p)[0] for i, p in enumerate(plain))


def test_page_text_inside_and_outside_articles(spark):
    stories = [sentence(30) for _ in range(8)]
    notice = [f"<body><article><div>Read our rules</div><p>{s}</p></article></body>" for s in stories]
    teaser = [f'<body><div class="story"><p>{s}</p></div><article>Next: {sentence(3)}</article></body>' for s in stories]
    rows = spark.createDataFrame([(i, f"http://{'abc'[i // 8]}.example/{i}", p) for i, p in enumerate([*notice, *teaser, teaser[0]])], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in pages.main_text(rows).collect()}
    assert [got[i] for i in range(8)] == stories
    assert all(s in got[8 + i] for i, s in enumerate(stories)) and stories[0] in got[16]


@pytest.mark.parametrize("layout", [
    '<div class="no-sidebar"><article>{}</article></div>', '<div class="content-sidebar-wrap"><main>{}</main></div>', "<form><article>{}</article></form>",
    "<form><div>{}</div></form>", '<article><section class="social-policy">{}</section></article>', '<div class="left-sidebar"><article>{}</article></div>',
    '<div class="plain">Read next: {}</div><article>{}</article>', '<article>{}<div class="comments-area"><article class="comment">So true {}</article></div></article>',
    '<aside><article>Also {}</article></aside><article>{}</article>', "<p>Intro<article>{}</p></article>"])
def test_page_layouts_keep_their_article(spark, layout):
    holes = layout.count("{}")
    main = 1 if layout.find("Read next") > 0 or layout.startswith("<aside") else 0
    texts = [[sentence(60 if hole == main else 6) for hole in range(holes)] for _ in range(12)]
    page = "<html><body>" + layout.replace("{}", "<p title=Don't>{}</p>", 1) + "</body></html>"
    rows = spark.createDataFrame([(i, f"http://a.example/{i}", page.format(*t)) for i, t in enumerate(texts)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in pages.main_text(rows).collect()} == {i: t[main] for i, t in enumerate(texts)}


def test_small_sites_and_broken_pages(spark):
    stories = [sentence(50) for _ in range(2)]
    rows = [(i, f"http://a.example/{i}", f"<div class=top>Our site</div><div class=b><p>{s}</p></div>") for i, s in enumerate(stories)]
    rows += [(2, "http://b.example/", None), (3, "http://b.example/", "<h1>One</h1><!-->Two <a href='x' title=\"a > b\">three</a> 1 < 2")]
    rows = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert [r.text for r in pages.main_text(rows).orderBy("page_id").collect()] == [*stories, "", "One\nTwo three 1 < 2"]
    assert pages.main_text(rows.limit(0)).count() == 0
    for broken in ('<a "', "<div>x", "<!x", "</a ", "<a b='", "</script", "<p class=x>", "<script"):
        began = time.process_time()
        pages.blocks(broken * (1_000_000 // len(broken)))
        assert time.process_time() - began < 8


def test_held_out_accuracy(spark, data_root, odd):
    tables = f"{data_root}/sf0.01"
    docs, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    right = F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
    assert language.document_languages(spark, tables).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").agg(right).first()[0] > 0.97
    scores = toxicity.document_toxicity(spark, tables).where("held_out").join(labels, "doc_id")
    assert scores.agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int"))).first()[0] > 0.9
    model = language.learn(docs)
    got = {r.doc_id: r.lang_pred for r in language.identify(odd, model).collect()}
    assert got[3] == got[4] == got[5] == got[10] == "und" and got[1] != "und"
    assert toxicity.scored(odd, toxicity.learn(docs, labels.limit(0))).where("score between 0 and 1").count() == len(ODD)


def test_pipeline_keeps_columns(spark, data_root):
    got = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard", "slot"] and got.count() > 0
