"""Each operator against its plain version, on small texts that include empty, null, long, tied and repeated ones."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from molsieve.llm import components, host_rules, language_network, licenses, mixing, near_duplicates, personal_data
from molsieve.llm import byte_bpe, token_files, vector_duplicates, web_archives
from molsieve.llm.jobs import RANK_FILE
from molsieve.session import shared_path
from tests.llm import plain

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, bucket string"


def invented_texts(seed=1):
    """Random words made up for the tests, with near copies, exact copies and odd texts."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgé", k=rng.randint(1, 6))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.choice([3, 30, 80, 200]))) for _ in range(40)]
    for base in texts[:12]:
        for changed in (0, 1, 3, 8, 20):
            copy = base.split()
            for _ in range(changed):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append("\n".join([" ".join(copy[:9]), " ".join(copy[9:])]))
    return texts + ["", None, " \t\n", "one", "One  TWO", "one two", "a b", "x " * 30_000, "line\nline\nline\n\n", "#$ <a|b> 100%"]


def table(spark, texts, first=1):
    """A documents table with nulls in other columns and names that operators might use themselves."""
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"host{i % 3}", None, -i, "x")
            for i, t in enumerate(texts, first)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    return invented_texts()


def by_id(df, key="doc_id"):
    rows = df.collect()
    assert len({r[key] for r in rows}) == len(rows)
    return {r[key]: r for r in rows}


def test_measures_and_host_verdicts(spark, texts):
    found = by_id(host_rules.host_rules(table(spark, texts)))
    for i, text in enumerate(texts, 1):
        row, want = found[i], plain.measures(text)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (row.base_failed and row.kept)


def test_a_failing_host_is_turned_down_with_its_good_documents(spark):
    good = " ".join(f"word{i}" for i in range(40))
    rows = [(i, good if i % 10 == 0 or i >= 300 else "short", None, "bad" if i < 300 else f"good{i % 5}", None, 0, "")
            for i in range(600)] + [(1000, good, None, None, None, 0, "")]
    found = by_id(host_rules.host_rules(spark.createDataFrame(rows, SCHEMA)))
    assert not found[0].kept and not found[0].base_failed and found[0].host_fail_rate > 0.5
    assert found[300].kept and found[1000].kept


def test_a_host_fails_by_a_rule_that_its_documents_survive(spark):
    words = [f"word{i}" for i in range(40)]
    marked = " ".join(f"{w} <|>#$%&" for w in words)
    lines = "\n".join(["go home"] * 4 + [" ".join(words)])
    kinds = {"marks": marked, "menus": lines, "plain": " ".join(words)}
    rows = [(i, kinds["plain"] if i % 8 == 0 else text, None, host, None, 0, "")
            for k, (host, text) in enumerate(kinds.items()) for i in range(k * 200, k * 200 + 200)]
    found = by_id(host_rules.host_rules(spark.createDataFrame(rows, SCHEMA)))
    assert not any(r.base_failed for r in found.values())
    assert {i // 200 for i, r in found.items() if r.kept} == {2}
    assert found[0].host_fail_rates["symbols"] > 0.5 > found[0].host_fail_rates["repeated_lines"]
    # Worked by hand: hosts differ so much that the prior weighs as one document, failing at the overall rate of 175 in 600.
    assert found[0].host_fail_rate == pytest.approx((175 + 175 / 600) / 201)


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_match_all_pairs(spark, texts, size):
    found = by_id(near_duplicates.near_duplicates(table(spark, texts), shingle_words=size))
    want = plain.near_duplicate_groups(dict(enumerate(texts, 1)), size)
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == want
    assert all(r.kept == (i == r.component_id) for i, r in found.items())


def test_near_copies_around_the_limit_are_compared_in_blocks(spark, monkeypatch):
    """Copies made up for the test, most of them just below the limit to each other, in blocks of a few rows."""
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 7)
    rng = random.Random(5)
    base = [f"word{i}" for i in range(120)]
    texts = []
    for changes in [2, 3, 4] * 40:
        copy = list(base)
        for at in rng.sample(range(120), changes):
            copy[at] = f"other{rng.randrange(1000)}"
        texts.append(" ".join(copy))
    found = by_id(near_duplicates.near_duplicates(table(spark, texts)))
    want = plain.near_duplicate_groups(dict(enumerate(texts, 1)), 5)
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == want


def test_repeated_rows_and_missing_ids_of_near_duplicates(spark):
    rows = [(3, "a b c"), (3, "a b c"), (5, "a b c"), (None, "a b c"), (7, None)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, True), (3, 3, True), (3, 3, True), (5, 3, False), (7, 7, True)]


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(3)
    shared, own = rng.integers(0, 2**63, 800).astype(np.uint64), rng.integers(0, 2**63, (2, 100)).astype(np.uint64)
    one, two = near_duplicates.super_minhash([np.concatenate([shared, o]) for o in own], 256)
    assert abs((one == two).mean() - 0.8) < 0.1


def test_components_of_chains_and_stars(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 230)] + [(5, 5), (None, 3)]
    rng.shuffle(links)
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 230)]}


def test_byte_pair_ids_match_the_tokenizer_and_decode_exactly(spark, texts):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    with open(path, encoding="ascii") as file:
        plain_encoding = tiktoken.Encoding("plain", pat_str=pattern, mergeable_ranks=byte_bpe.read_ranks(file.read()),
                                           special_tokens={})
    odd = ["it's they'll 'quoted' we've''s", "  two  blanks \n\n x", "٣٤ ½ 漢字かな 😀😀 é", "\r\n\t tab  wide ", "<|endoftext|>"]
    found = by_id(byte_bpe.encode_texts(table(spark, texts + odd), path))
    for i, text in enumerate(texts + odd, 1):
        assert list(found[i].ids) == plain_encoding.encode_ordinary(text or "")
        assert bytes(found[i].decoded).decode() == (text or "")


def test_token_files_give_back_every_id_in_order(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, files = Tokenizer.from_file(path), shared_path(spark, "test-token-files")
    token_files.write_token_files(table(spark, texts), path, files)
    found, start = by_id(token_files.read_token_files(spark, files)), 0
    for i, text in enumerate(texts, 1):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert (found[i].start, found[i].n_tokens, list(found[i].ids)) == (start, len(ids), ids)
        start += len(ids)
    digests = by_id(token_files.read_token_files(spark, files, digests=True))
    assert digests[1].ids_crc32 == zlib.crc32(np.array(found[1].ids, dtype="<u4").tobytes())


def test_encoders_remember_slices_within_a_stated_number_of_bytes(monkeypatch):
    monkeypatch.setattr(byte_bpe, "CACHE_BYTES", 40_000)
    encoder, calls = byte_bpe.SliceEncoder(lambda new: calls.append(len(new)) or [np.array([len(s)], "<u4").tobytes() for s in new]), []
    for turn in range(50):
        text = " ".join(["often"] * 9 + [f"w{turn}x{i}" for i in range(100)] + ["y" * 50_000 * (turn == 7)])
        words = text.encode()
        ids, _ = encoder.encode(np.frombuffer(words, np.uint8), np.array([0, len(words)]))
        assert int(ids.sum()) == len(words) and encoder.remembered_bytes() <= 2 * 40_000
    encoder.forget()
    assert encoder.remembered_bytes() == 0


def test_a_batch_of_texts_leaves_memory_before_the_next_one_arrives():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), encoding="ascii") as file:
        vocabulary = byte_bpe.Vocabulary(file.read())
    before, held = pa.total_allocated_bytes(), []

    def batches():
        for _ in range(3):
            texts = pa.RecordBatch.from_pydict({"id": list(range(400)), "text": ["some words " * 500] * 400})
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, texts.schema) as writer:
                writer.write_batch(texts)
            waiting = [pa.ipc.open_stream(sink.getvalue()).read_next_batch()]  # all columns share one buffer, as in tasks
            del texts, writer, sink
            yield waiting.pop()
            held.append(pa.total_allocated_bytes() - before)

    rows = sum(len(b) for b in byte_bpe.encoded_batches(batches(), vocabulary, byte_bpe._digest_rows, ["id", "n", "ids", "decoded"]))
    assert rows == 1_200 and max(held) < 1 << 20  # a batch has 2.2 MB


def test_code_lengths_are_limited_and_complete():
    counts = np.array([0, *(2**k for k in range(30))])
    lengths = token_files.code_lengths(counts, 8)
    assert lengths[0] == 0 and lengths.max() == 8 and sum(2.0 ** -int(n) for n in lengths[1:]) == 1
    assert list(token_files.code_lengths(np.array([1, 1, 2, 4]), 8)) == [3, 3, 2, 1]
    assert set(token_files.code_lengths(np.ones(300, np.int64), 8)) == {8, 9}


def test_archives_round_trip_with_magic_strings_in_payloads(spark):
    pages = {i: h for i, h in enumerate([
        "<p>page</p>" * 20, "<p>page</p>" * 20, "short", "short", "", None, "é" * 60, "é" * 60,
        "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.0\r\n", "\r\n\r\nWARC/1.0\r\n\r\n" * 9], 1)}
    path = shared_path(spark, "test-archives")
    rows = [(i, None if i == 3 else f"http://host/{i}", h) for i, h in pages.items()]
    web_archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2), path)
    found = by_id(web_archives.read_archives(spark, path), "record_id")
    want = plain.archive_records(pages)
    assert {i: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for i, r in found.items()} == want
    assert all(r.payload == (pages[i] or "") for i, r in found.items() if r.record_type == "response")


def test_pages_behind_a_very_long_url_are_read(spark):
    path = shared_path(spark, "test-long-url")
    rows = [(i, "http://host/" + "a" * (200_000 if i == 2 else i), f"<p>page {i}</p>") for i in range(1, 6)]
    web_archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), path)
    found = by_id(web_archives.read_archives(spark, path), "record_id")
    assert {i: (r.url, r.payload) for i, r in found.items()} == {i: (url, html) for i, url, html in rows}


def test_licence_texts_match_in_other_spellings(spark):
    text = "Copyright (c) 2020 Somebody\nLICENSED under the   Apache Licence - version 2.0!"
    rows = [(1, text), (2, "Some words.\nLicensed under CC BY 4.0\nmore"), (3, None), (4, ""), (5, text + " Not quite.")]
    found = by_id(licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")))
    assert (found[1].license, found[2].line_licenses) == ("Apache-2.0", ["CC-BY-4.0"])
    assert not any(found[i].license or found[i].line_licenses for i in (3, 4, 5))


def test_full_licence_texts_and_all_versions_of_notices_are_known(spark):
    folder = os.path.join(os.path.dirname(licenses.__file__), "license_files")
    names = sorted(name.removesuffix(".txt") for name in os.listdir(folder))
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "CC-BY-SA-4.0"} <= set(names)
    rows = []
    for name in names:
        with open(os.path.join(folder, f"{name}.txt"), encoding="utf-8") as file:
            rows.append((len(rows), file.read()))
    notices = {"This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
               "Licensed under CC BY-NC-SA 3.0": "CC-BY-NC-SA-3.0", "Released under the GNU AGPL v3 or later": "AGPL-3.0-or-later"}
    rows += [(100 + i, text) for i, text in enumerate(notices)]
    found = by_id(licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [found[i].license for i, _ in rows] == [name.split("_")[0] for name in names] + list(notices.values())


def test_network_gradients_and_held_out_accuracy(spark):
    rng = random.Random(5)
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ter"], "cc": ["ção", "ñe", "que"]}  # invented languages
    rows = [(i, " ".join("".join(rng.choices(syllables[k], k=3)) for _ in range(30)), k)
            for i, k in enumerate(rng.choices(list(syllables), k=240))] + [(900, None, "aa"), (901, "12 !", "aa"), (902, "", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language_network.train_network(documents.filter("doc_id % 2 = 0"), steps=60)
    found = by_id(language_network.predict_languages(documents, network))
    assert np.mean([found[i].lang_pred == k for i, _, k in rows[:240] if i % 2]) > 0.95
    assert {found[i].lang_pred for i in (900, 901, 902)} == {"und"}
    steps = np.random.default_rng(1).integers(97, 120, (6, 5)).astype(np.uint8)
    target = np.array([0, 1, 2, 0, 1])
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    loss, grads = network.gradients(steps, target)
    for name in ("W", "Uf", "Vb"):
        place = tuple(0 for _ in grads[name].shape)
        network.weights[name][place] += 1e-2
        after = network.gradients(steps, target)[0]
        network.weights[name][place] -= 1e-2
        assert abs((after - loss) / 1e-2 - grads[name][place]) < 2e-2


def test_personal_data_of_fixed_patterns_and_contexts(spark):
    # All identifiers are made up for the test.
    cases = ["mail a.b+c@site.example.org, x@y and p@q.r_s@t.uv", "at 10.0.0.255 or 256.1.1.1, 1.2.3.4.5.6.7.8", "4111 1111 1111 1111",
             "4111-1111-1111-1112 4111  1111", "+44 (20) 7946-0958 +1 2", "9" * 9_000, "@" * 9_000, "é😀 a@b.cd", "", None]
    cases += [f"words then phone: +1 555 010 {1000 + i} and more" for i in range(9)] + ["words then phone: 555-0199-22 and more"]
    found = by_id(personal_data.find_personal_data(table(spark, cases)))
    names = personal_data.KINDS
    for i, text in enumerate(cases, 1):
        assert [(names[s.kind], s.start, s.end) for s in found[i].base] == plain.personal_data(text)
    assert [s.value for s in found[len(cases)].all_spans] == ["555-0199-22"]


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(6)
    base = rng.standard_normal((12, 16))
    vectors = {i: (i % 2, (base[i % 12] + rng.standard_normal(16) * rng.choice([0, 0.1, 0.25])).tolist()) for i in range(200)}
    vectors |= {900: (1, None), 901: (1, [0.0] * 16), 902: (None, base[0].tolist()), 903: (0, [float("nan")] * 16), 904: (0, []),
                905: (0, [1.0, None]), 906: (0, [1e300] * 16), 907: (0, [1e-300] * 16)}
    rows = [(i, v, label) for i, (label, v) in vectors.items()]
    found = by_id(vector_duplicates.vector_duplicates(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")), "vec_id")
    assert {i: (r.n_links, r.component_id) for i, r in found.items()} == plain.vector_groups(vectors)


def test_mixing_weights_reach_the_target_shares(spark):
    rng = random.Random(7)
    rows = [(i, " ".join("w" * rng.randint(1, 9) for _ in range(20)), rng.choice(["x", "x", "y"]), rng.choice(["p", "p", "p", "q"]))
            for i in range(4000)] + [(9001, None, "x", None), (9002, "", None, "p")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    rates = mixing.mixing_rates(mixing.with_cells(documents), {"source": 0.0, "lang": 0.0}).collect()
    total = sum(r.weight for r in rates)
    for name, values in (("source", "pq"), ("lang", "xy")):
        for value in values:
            assert abs(sum(r.weight for r in rates if r[name] == value) / total - 0.5) < 0.01
    found = by_id(mixing.mix_documents(documents, temperatures={"source": 0.0, "lang": 0.0}))
    drawn = [r for r in found.values() if r.sampled]
    assert abs(sum(r.source == "q" for r in drawn) / len(drawn) - 0.5) < 0.08
    assert not found[9001].sampled and found[9002].probability == 0


def test_a_source_of_one_document_is_kept_whole_and_leaves_the_sample_of_the_others(spark):
    rows = [(i, "word " * 20, "x", "p" if i % 3 else "q") for i in range(3000)]
    schema = "doc_id long, text string, lang string, source string"
    for more in ([], [(9000, "word " * 20, "x", "rare")]):
        found = by_id(mixing.mix_documents(spark.createDataFrame(rows + more, schema), sample_share=0.6))
        assert abs(sum(r.n_tokens * r.probability for r in found.values()) / sum(r.n_tokens for r in found.values()) - 0.6) < 1e-6
        assert abs(sum(r.sampled for r in found.values()) / len(found) - 0.6) < 0.05
    assert found[9000].probability == 1 and found[9000].sampled
    everything = by_id(mixing.mix_documents(spark.createDataFrame(rows + more, schema), sample_share=1.0))
    assert all(r.sampled for r in everything.values())


def test_contradicting_target_shares_are_reported_and_the_language_wins(spark):
    rows = [(i, "word " * 20, *(("x", "p") if i % 10 else ("y", "q"))) for i in range(1000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    with pytest.warns(UserWarning, match=r"source 29\.\d%, lang 0\.0%, topic 0\.0%"):
        rates = {r.source: r.weight for r in mixing.mixing_rates(mixing.with_cells(documents)).collect()}
    assert abs(rates["q"] / sum(rates.values()) - 0.1**0.7 / (0.1**0.7 + 0.9**0.7)) < 1e-6


def test_empty_tables(spark):
    documents, path = table(spark, []), os.environ["TOKENIZER_DIR"]
    files = shared_path(spark, "test-empty")
    token_files.write_token_files(documents, f"{path}/byte_bpe_50k.json", files)
    network = language_network.train_network(documents)
    results = [host_rules.host_rules(documents), near_duplicates.near_duplicates(documents), licenses.scan_licenses(documents),
               token_files.read_token_files(spark, files), personal_data.find_personal_data(documents),
               mixing.mix_documents(documents), language_network.predict_languages(documents, network),
               byte_bpe.encode_texts(documents, f"{path}/byte_bpe_multi_50k.tiktoken"),
               vector_duplicates.vector_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"))]
    assert [df.count() for df in results] == [0] * len(results)
