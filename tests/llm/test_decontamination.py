from random import Random
from unittest import mock

import pyarrow as pa
import pytest

from clickflow.llm import decontamination, window_join
from clickflow.llm.decontamination import (
    MatchRule,
    drop_contaminated,
    flag_contamination,
)
from clickflow.llm.templates import TokenKind, tokenize_canonical, build_forms
from clickflow.sources.frames import read_dataset, create_small_dataframe
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, large_scale_plans, collect_sorted_rows

# A synthetic exam question in which every six-word window contains a template parameter.
QUESTION_TEMPLATE = (
    "{0} walks to school for {3} {5} and then meets {1}, who has already cycled {4} {6} along the "
    "river. If {2} turns back after {3} more {5}, how far is {1} from home?"
)
ORIGINAL = QUESTION_TEMPLATE.format("Tom", "Ann", "Tom", 5, 12, "miles", "miles")
RENAMED = QUESTION_TEMPLATE.format(
    "Mary Jones", "Raj", "Mary Jones", "twenty five", "1,250.5", "km", "km"
)
INCONSISTENTLY_RENAMED = QUESTION_TEMPLATE.format(
    "Bob", "Sue", "Jim", 7, 9, "hours", "dollars"
)
PASSAGE = generate_text(Random(9), 50)
SHORT_ITEM = "name the largest moon that circles the ringed planet"


@pytest.fixture
def benchmark(spark):
    items = [
        (1, ORIGINAL),
        (8, ORIGINAL),
        (2, PASSAGE),
        (3, SHORT_ITEM),
        (4, None),
        (5, ""),
        (6, "no"),
    ]
    items.append((None, "1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14"))
    return create_small_dataframe(spark, items, "item_id bigint, text string")


def embed_in_document(text):
    rng = Random(text)
    return (
        f"{generate_text(rng, 40)} Exercise: {text} Solution: {generate_text(rng, 40)}"
    )


CASES = [
    (embed_in_document(ORIGINAL), 1, "verbatim"),
    (embed_in_document(ORIGINAL.upper().replace(" ", "!! \n")), 1, "verbatim"),
    (embed_in_document(ORIGINAL.lower()), 1, "verbatim"),
    (embed_in_document(RENAMED), 1, "template"),
    (embed_in_document(INCONSISTENTLY_RENAMED), None, None),
    (generate_text(Random(10), 30_000) + " " + PASSAGE, 2, "verbatim"),
    (embed_in_document(" ".join(PASSAGE.split()[10:23])), 2, "verbatim"),
    (embed_in_document(" ".join(PASSAGE.split()[10:19])), None, None),
    (SHORT_ITEM, 3, "verbatim"),
    (", ".join(map(str, range(50, 90))), None, None),
    (embed_in_document("nothing to see"), None, None),
    (None, None, None),
    ("", None, None),
]


def assert_cases(result):
    assert len(result) == len(CASES) + 2
    for row in result:
        _, item_id, match_kind = next(case for case in CASES if case[0] == row.text)
        expected = (item_id is not None, int(item_id is not None), item_id, match_kind)
        assert (
            row.contaminated,
            row.n_items,
            row.item_id,
            row.match_kind,
        ) == expected, row.doc_id


@pytest.fixture
def docs(spark):
    rows = [(k, text) for k, (text, *_) in enumerate(CASES)]
    return add_conflicting_columns(
        create_documents_df(spark, [*rows, rows[0], (None, CASES[3][0])]), "n_items"
    )


def test_flags_only_verbatim_and_consistent_template_matches(docs, benchmark):
    result = flag_contamination(docs, benchmark).collect()
    assert_cases(result)
    assert_conflicting_columns_preserved(result)


def test_flags_contamination_without_broadcast_joins(spark, docs, benchmark):
    with large_scale_plans(spark):
        assert_cases(flag_contamination(docs, benchmark).collect())


def test_drops_inconsistent_rewrite_when_slot_consistency_check_is_disabled(
    docs, benchmark
):
    clean_df = drop_contaminated(docs, benchmark, MatchRule(min_consistency=0))
    assert clean_df.dtypes == docs.dtypes
    assert sorted(row.doc_id for row in clean_df.collect()) == [7, 9, 10, 11, 12]


def create_items_df(spark, texts):
    return create_small_dataframe(
        spark, enumerate(texts), "item_id bigint, text string"
    )


def test_common_phrase_generates_no_candidates_but_counts_toward_coverage(spark):
    rng = Random(11)
    phrase = "which of the following statements is the most accurate"
    questions = [
        f"{phrase} {'q' * (k + 1)} {generate_text(rng, 4).lower()}" for k in range(200)
    ]
    texts = [f"{generate_text(rng, 20)} {phrase} then" for _ in range(200)] + [
        questions[7]
    ] * 100
    docs = create_documents_df(spark, enumerate(texts))
    spy = mock.Mock(wraps=decontamination._alignments)
    with mock.patch.object(decontamination, "_alignments", spy):
        contaminated_df = flag_contamination(
            docs, create_items_df(spark, questions)
        ).filter("contaminated")
    expected = [(k, 1, 7, 1.0) for k in range(200, 300)]
    assert (
        collect_sorted_rows(
            contaminated_df.select("doc_id", "n_items", "item_id", "item_share")
        )
        == expected
    )
    [matches_df] = spy.call_args.args
    # Nine windows from the single leaked question, in both verbatim and template form.
    assert matches_df.count() == 18


def brute_force_coverage(text, item, rule):
    """Return the maximum item coverage over all offsets, or None if no alignment meets the rule."""
    doc_words = text.split()
    item_words = item.split()
    max_covered = 0
    for offset in range(-len(item_words), len(doc_words)):
        covered = set()
        for k in range(max(0, -offset), len(item_words) - rule.window + 1):
            if item_words[k:][: rule.window] == doc_words[offset + k :][: rule.window]:
                covered.update(range(k, k + rule.window))
        max_covered = max(max_covered, len(covered))
    meets_threshold = (
        max_covered >= rule.enough_tokens
        or max_covered / len(item_words) >= rule.enough_share
    )
    return max_covered / len(item_words) if meets_threshold else None


def test_items_with_shared_windows_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(window_join, "ANCHORS_PER_PART", 2)
    rng = Random(12)
    rule = MatchRule(window=3, enough_tokens=8)

    def generate_unique_texts(n):
        return sorted(
            {" ".join(rng.choices("xyz", k=rng.randint(5, 16))) for _ in range(n)}
        )

    items = generate_unique_texts(30)
    texts = generate_unique_texts(120)
    expected = []
    for doc_id, text in enumerate(texts):
        coverages = list(
            filter(None, (brute_force_coverage(text, item, rule) for item in items))
        )
        expected.append((doc_id, len(coverages), max(coverages, default=None)))
    result = flag_contamination(
        create_documents_df(spark, enumerate(texts)),
        create_items_df(spark, items),
        rule,
    )
    assert_same_rows(
        collect_sorted_rows(result.select("doc_id", "n_items", "item_share")), expected
    )
    assert {0, 1, 2} <= {n_items for _, n_items, _ in expected}


def test_heavily_parameterized_questions_match_with_full_coverage(spark):
    # Synthetic questions. Every window of the second has at least four placeholders.
    speed_template = "{} drives {} {u} in {} hours and {} {u} in {} hours. What is his average speed?"
    mixture_template = "{} mixes {} {u}, {} {u} and {} {u}, {} {u} with {} {u}, {} {u}"
    median_template = "find the median of " + ", ".join(["{}"] * 20)
    items = [
        speed_template.format("Tom", 60, 2, 90, 3, u="miles"),
        mixture_template.format("Ann", *range(6), u="cups"),
        median_template.format(*range(20)),
    ]
    texts = [
        speed_template.format("Raj", 80, 4, 50, 5, u="km"),
        mixture_template.format("Sue", *range(10, 16), u="ml"),
        median_template.format(*range(30, 50)),
        speed_template.format("Raj", 7, 7, 7, 7, u="km"),
        median_template.format(*range(30, 50)).replace("find the median", "a row"),
    ]
    result = flag_contamination(
        create_documents_df(spark, enumerate(texts)), create_items_df(spark, items)
    )
    contaminated_df = result.filter("contaminated").select(
        "doc_id", "item_id", "item_share", "match_kind"
    )
    assert collect_sorted_rows(contaminated_df) == [
        (k, k, 1.0, "template") for k in range(3)
    ]


def brute_force_template_coverage(text, item, rule):
    """Like `brute_force_coverage`, but compare template forms and ignore slot values."""
    doc_form, item_form = (build_forms(pa.array([value]))[1] for value in (text, item))
    doc_symbols = doc_form.symbols.tolist()
    item_symbols = item_form.symbols.tolist()
    coverages = []
    for offset in range(-len(item_symbols), len(doc_symbols)):
        covered = set()
        for k in range(max(0, -offset), len(item_symbols) - rule.window + 1):
            if (
                item_symbols[k:][: rule.window]
                == doc_symbols[offset + k :][: rule.window]
            ):
                covered.update(range(k, k + rule.window))
        coverage = len(covered) / len(item_symbols)
        meets_threshold = (
            len(covered) >= rule.enough_tokens or coverage >= rule.enough_share
        )
        if (
            meets_threshold
            and 2 * sum(item_form.slots[k] == 0 for k in covered) >= rule.window
        ):
            coverages.append(coverage)
    return max(coverages, default=None)


def test_items_with_many_placeholders_match_brute_force(spark):
    rng = Random(13)
    rule = MatchRule(min_consistency=0)

    def generate_unique_texts(n, slot_value):
        tokens = ["x", "y", f"{slot_value},"]
        lengths = [rng.randint(6, 30) for _ in range(n)]
        return sorted({" ".join(rng.choices(tokens, [3, 1, 9], k=k)) for k in lengths})

    items = generate_unique_texts(30, 1)
    texts = generate_unique_texts(100, 2)
    expected = []
    for doc_id, text in enumerate(texts):
        coverages = list(
            filter(
                None,
                (brute_force_template_coverage(text, item, rule) for item in items),
            )
        )
        expected.append((doc_id, len(coverages), max(coverages, default=None)))
    result = flag_contamination(
        create_documents_df(spark, enumerate(texts)),
        create_items_df(spark, items),
        rule,
    )
    assert_same_rows(
        collect_sorted_rows(result.select("doc_id", "n_items", "item_share")), expected
    )
    assert {0, 1, 2} <= {n_items for _, n_items, _ in expected}


@pytest.mark.parametrize(
    "word", ["sea", " sea", " miles", " she", " ten", " Tom", " ﬁne", "a1"]
)
def test_word_tokenizes_identically_alone_and_in_sentence(word):
    assert tokenize_canonical(word) == tokenize_canonical(f"and {word}.")[1:-1]


def test_empty_tables(docs, benchmark):
    assert flag_contamination(docs.limit(0), benchmark).collect() == []
    assert drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_sample_corpus_matches_naive_ngram_search(spark, sample_dir):
    docs, items = (
        read_dataset(spark, sample_dir, name) for name in ("documents", "benchmark")
    )

    def extract_ngrams(text):
        words = [
            word
            for word, kind in tokenize_canonical(text)
            if kind is not TokenKind.BREAK
        ]
        return set(zip(*(words[k:] for k in range(13))))

    benchmark_ngrams = set().union(
        *(extract_ngrams(row.text) for row in items.collect())
    )
    result = flag_contamination(docs, items).collect()
    assert [row.contaminated for row in result] == [
        bool(extract_ngrams(row.text) & benchmark_ngrams) for row in result
    ]
    assert any(row.contaminated for row in result)
