"""TF-IDF and cosine similarity on small made-up corpora, and pair finders against brute force."""

from __future__ import annotations

import itertools
import math

import pytest

from inkwell.operators import duplicates as D
from inkwell.operators import features as T
from inkwell.operators import knn as K
from inkwell.operators import similarity as S
from inkwell.plans import similarity as plans
from inkwell.sources import landing


@pytest.fixture(scope="module")
def stop(spark, sf001):
    return spark.read.parquet(f"{sf001}/stop_words.parquet")


def corpus(spark, rows):
    # Texts passed here are made up for the tests.
    return spark.createDataFrame(rows, "file_name string, text string")


def scores(spark, stop, rows, target="10.txt"):
    books = corpus(spark, rows)
    w = T.corpus_tfidf(books, stop)
    return {r.file_name: r.score for r in S.cosine_to_target(w, books, target).collect()}


def test_scores_and_idf(spark, stop):
    rows = [("10.txt", "whale whale ship"), ("14.txt", "Whale WHALE ship."), ("11.txt", "whale ship sea"),
            ("12.txt", "rose garden"), ("13.txt", "the and")]
    got = scores(spark, stop, rows)
    assert got["14.txt"] == pytest.approx(1.0)
    assert got["11.txt"] == pytest.approx(0.438964, abs=1e-6)
    assert got["12.txt"] == 0.0 and got["13.txt"] == 0.0
    assert "10.txt" not in got
    books = corpus(spark, rows)
    counts = T.hashed_term_counts(T.book_tokens(books, stop))
    idf = {r.bucket: r.idf for r in T.idf_weights(counts, T.book_count(books)).collect()}
    assert idf[6945] == pytest.approx(math.log(6 / 4))
    assert idf[9617] == pytest.approx(math.log(6 / 2))


def test_empty_tokens_count_as_terms(spark, stop):
    rows = [("10.txt", "whale, ship"), ("2.txt", "rose, garden"), ("3.txt", "sea")]
    assert scores(spark, stop, rows)["2.txt"] == pytest.approx(0.079298, abs=1e-6)


def test_zero_norm_scores_zero(spark, stop):
    assert scores(spark, stop, [("10.txt", "whale ship"), ("2.txt", "whale ship")]) == {"2.txt": 0.0}


def test_missing_target_raises(spark):
    books = corpus(spark, [("1.txt", "x")])
    with pytest.raises(S.MissingTargetError):
        S.require_book(books, "10.txt")


def test_comparison_set_orders_names_as_strings(spark):
    books = corpus(spark, [(n, "x") for n in ["1.txt", "2.txt", "10.txt", "100.txt"]])
    got = {r.file_name for r in S.comparison_set(books.select("file_name"), "10.txt", 2).collect()}
    assert got == {"10.txt", "1.txt", "100.txt"}


def brute_vectors(spark, folder):
    w = plans.tfidf_weights(spark, folder).collect()
    vec = {}
    for r in w:
        vec.setdefault(r.file_name, {})[r.bucket] = r.weight
    return vec


def cos(va, vb):
    na = math.sqrt(sum(x * x for x in va.values()))
    nb = math.sqrt(sum(x * x for x in vb.values()))
    if na == 0 or nb == 0:
        return 0.0
    return sum(x * vb.get(k, 0.0) for k, x in va.items()) / na / nb


def test_cosine_pairs_match_brute_force(spark, sf001):
    vec = brute_vectors(spark, sf001)
    names = sorted(vec)
    want = {(a, b) for a, b in itertools.combinations(names, 2) if cos(vec[a], vec[b]) >= 0.5}
    got = {(r.file_a, r.file_b) for r in D.cosine_pairs(plans.tfidf_weights(spark, sf001), 0.5).collect()}
    assert got == want


def test_jaccard_pairs_match_brute_force(spark, sf001):
    toks = {r.file_name: {t for t in r.tokens if t} for r in plans.book_tokens(spark, sf001).collect()}
    names = sorted(n for n in toks if toks[n])
    want = {}
    for a, b in itertools.combinations(names, 2):
        j = len(toks[a] & toks[b]) / len(toks[a] | toks[b])
        if j >= 0.8:
            want[(a, b)] = j
    got = {(r.file_a, r.file_b): r.jaccard_est for r in plans.lsh_near_duplicate_pairs(spark, sf001).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-12 for k in got)


@pytest.mark.parametrize("block_size", [7, 1000])
def test_all_books_top_similar_matches_brute_force(spark, sf001, block_size):
    vec = brute_vectors(spark, sf001)
    books = plans._books(spark, sf001)
    names = sorted(r.file_name for r in books.select("file_name").collect())
    want = set()
    for a in names:
        ranked = sorted((-round(cos(vec.get(a, {}), vec.get(b, {})), 12), b) for b in names if b != a)[:5]
        want |= {(a, i + 1, b, round(-s, 9) + 0.0) for i, (s, b) in enumerate(ranked)}
    weights = T.corpus_tfidf(books, plans._stop(spark, sf001))
    got = {(r.file_name, r.rank, r.other, round(r.score, 9) + 0.0)
           for r in K.top_similar_all(weights, books, 5, block_size=block_size).collect()}
    assert got == want


def test_vectors_are_not_copied_for_comparisons(spark, stop):
    """Blocks are read where they are stored; only the best partners are shuffled."""
    books = corpus(spark, [(f"{n}.txt", f"whale ship{'s' * n}") for n in range(9)])
    weights = T.corpus_tfidf(books, stop)
    for found in (K.top_similar_all(weights, books, 2, block_size=2), D.cosine_pairs(weights, 0.1, books=books, most_each=0)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" in plan and "FlatMapGroups" not in plan
    alone = books.where("file_name = '1.txt'")
    assert K.top_similar_all(T.corpus_tfidf(alone, stop), alone).count() == 0


def test_requested_books_meet_other_books_in_blocks(spark, stop):
    """Scores are not summed up from a row for every shared term of every pair."""
    books = corpus(spark, [("1.txt", "whale ship"), ("2.txt", "whale sea"), ("3.txt", "rose")])
    requests = spark.createDataFrame([(1, "1.txt", 2)], "request_id bigint, target_name string, top_k int")
    answers = S.answer_requests(S.request_status(requests, books), T.corpus_tfidf(books, stop), books)
    assert "CartesianProduct" in answers._jdf.queryExecution().executedPlan().toString()
    assert [r.file_name for r in answers.orderBy("rank").collect()] == ["2.txt", "3.txt"]


def test_batch_requests_agree_with_single_target(spark, sf001):
    answers = plans.batch_similarity_requests(spark, sf001).collect()
    reqs = spark.read.parquet(f"{sf001}/similarity_requests.parquet").dropDuplicates(["request_id"]).collect()
    invalid = {r.request_id for r in plans.invalid_similarity_requests(spark, sf001).collect()}
    answered = {r.request_id for r in answers}
    assert answered.isdisjoint(invalid)
    for req in reqs:
        if req.request_id in invalid:
            continue
        k = req.top_k or 25
        want = [(r.file_name, r.score) for r in plans.whole_corpus_similarity(spark, sf001, req.target_name, k).collect()]
        got = sorted((r.rank, r.file_name, r.score) for r in answers if r.request_id == req.request_id)
        assert [(f, s) for _, f, s in got] == want


def test_requests_for_more_books_than_there_are(spark, stop):
    books = corpus(spark, [("10.txt", "whale ship"), ("2.txt", "whale ship sea"), ("3.txt", "rose"), ("1.txt", "garden"), ("4.txt", "")])
    requests = spark.createDataFrame(
        [(1, "10.txt", 2147483647), (2, "10.txt", 2), (3, "4.txt", None), (4, "5.txt", 1), (5, "10.txt", 0)],
        "request_id bigint, target_name string, top_k int",
    )
    status = S.request_status(requests, books)
    got = {}
    for r in S.answer_requests(status, T.corpus_tfidf(books, stop), books).orderBy("request_id", "rank").collect():
        got.setdefault(r.request_id, []).append(r.file_name)
    assert got == {1: ["2.txt", "1.txt", "3.txt", "4.txt"], 2: ["2.txt", "1.txt"], 3: ["1.txt", "10.txt", "2.txt", "3.txt"]}
    assert S.answer_requests(status.where("request_id = 4"), T.corpus_tfidf(books, stop), books).count() == 0


def test_names_are_numbered_over_many_parts(spark):
    names = spark.range(500).selectExpr("cast(id as string) as file_name").repartition(7)
    got = {r.file_name: r._2 for r in S.numbered(names).withColumnRenamed("_place", "_2").collect()}
    assert got == {n: i for i, n in enumerate(sorted(got), 1)} and len(got) == 500


def test_long_stop_word_lists_are_removed_alike(spark, sf001, stop):
    from inkwell.operators import metadata as M

    files = spark.read.parquet(f"{sf001}/ebook_files.parquet")
    # Words that no text holds make the list too long to inline.
    longer = stop.unionByName(spark.range(T.INLINE_STOP_WORDS).selectExpr("concat('0', id) as word"))
    rows = lambda words: sorted(map(tuple, M.sized_books(files, words).select("path", "n_terms").collect()))
    assert rows(longer) == rows(stop)


def test_words_are_counted_by_language_in_one_scan(spark, sf001):
    """No counts for each single book are joined with the languages of the books."""
    plan = plans.top_words_per_language(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.count("Relation") == 1


def test_only_chosen_files_reach_the_version_shuffle(spark, sf001):
    files = spark.read.parquet(f"{sf001}/ebook_files.parquet")
    names = spark.createDataFrame([("10.txt",)], "file_name string")
    plan = landing.current_books(plans.chosen_files(files, names))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("LeftSemi")


def test_scores_without_empty_tokens(spark, stop, tmp_path):
    """Made-up books: without empty tokens, doubled separators score like single ones."""
    texts = {"10.txt": "whale,, ship", "1.txt": "whale, sea, , sea", "2.txt": "rose,  garden", "3.txt": "", "4.txt": ", ,"}

    def landed(name, separator):
        rows = [(f"hdfs://h/corpus/books/{n}", None, 1, t if separator is None else separator.join(t.replace(",", " ").split()) or t, None)
                for n, t in texts.items()]
        folder = str(tmp_path / name)
        schema = "path string, modified_at timestamp, size_bytes bigint, content string, landed_at timestamp"
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/ebook_files.parquet")
        stop.write.parquet(f"{folder}/stop_words.parquet")
        return folder

    got = {r.file_name: r for r in plans.empty_token_effect(spark, landed("doubled", None)).collect()}
    single = {r.file_name: r.score for r in plans.target_scores(spark, landed("single", " ")).collect()}
    assert {n: r.score_without_empty for n, r in got.items()} == single
    assert set(single) == {"1.txt", "2.txt", "4.txt"}
    assert got["2.txt"].score > 0 == got["2.txt"].score_without_empty
    with pytest.raises(S.MissingTargetError):
        plans.empty_token_effect(spark, str(tmp_path / "single"), target="9.txt")


def test_sets_that_are_half_alike_seldom_share_a_band(spark):
    """Such pairs grow with the square of the corpus, so few of them may become candidates."""
    sets = [(f"{k}.txt", [f"all{i}" for i in range(100)] + [f"own{k}-{i}" for i in range(50)]) for k in range(60)]
    sets += [("near.txt", sets[0][1][:-20]), ("copy.txt", sets[0][1][::-1]), ("empty.txt", [])]
    books = spark.createDataFrame(sets, "file_name string, terms array<string>")
    bands = {r.file_name: set(enumerate(r.bands)) for r in books.select("file_name", D.band_hashes(books.terms, 102, 12).alias("bands")).where("size(terms) > 0").collect()}
    half_alike = [bands[a[0]] & bands[b[0]] for a, b in itertools.combinations(sets[:60], 2)]
    assert sum(map(bool, half_alike)) < 0.05 * len(half_alike)
    found = {(r.file_a, r.file_b): round(r.jaccard_est, 9) for r in D.jaccard_pairs(books).collect()}
    alike = round(130 / 150, 9)
    assert found == {("0.txt", "copy.txt"): 1.0, ("0.txt", "near.txt"): alike, ("copy.txt", "near.txt"): alike}
