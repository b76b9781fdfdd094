"""Test that terms are counted per Arrow batch without exploding to one row per occurrence."""

from collections import Counter

import pytest

from tests.test_scale import get_executed_plan, settings
from tickertone.operators import lexicon
from tickertone.operators.tfidf import compute_term_frequencies

# The documents are synthetic test data.
DOCUMENTS = [
    (1, ["up", "up", "up"]),
    (1, None),
    (2, []),
    (1, ["up", "down"]),
    (None, ["süß"]),
    (2, ["down", "up"]),
] * 2


@pytest.mark.parametrize("batch_rows", [1, 5])
def test_terms_are_counted_per_key_and_never_span_documents(spark, batch_rows):
    term_counts = Counter()
    document_counts = Counter()
    for fold, tokens in DOCUMENTS:
        ngrams = [
            tokens[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(tokens or []) - n + 1)
        ]
        terms = [(fold, " ".join(ngram)) for ngram in ngrams]
        term_counts.update(terms)
        document_counts.update(set(terms))
    documents_df = spark.createDataFrame(
        DOCUMENTS, "fold int, tokens array<string>"
    ).coalesce(1)
    counts_df = compute_term_frequencies(documents_df, 3, ["fold"])
    with settings(spark, execution_arrow_maxRecordsPerBatch=batch_rows):
        assert set(map(tuple, counts_df.collect())) == {
            (*term, n, document_counts[term]) for term, n in term_counts.items()
        }
    assert "Generate" not in get_executed_plan(counts_df)


@pytest.mark.parametrize("max_inline_words", [0, 10])
def test_content_is_tokenized_per_batch(spark, monkeypatch, max_inline_words):
    monkeypatch.setattr(lexicon, "MAX_INLINE_WORDS", max_inline_words)
    # The texts are synthetic test data.
    expected = {
        None: None,
        "": [],
        "The a_b,x 42\tup!UP": ["a_b", "42", "up", "up"],
        "Thé café—é ﬁne 📈ok ½ 株価 ét": ["cafe", "fine", "ok", "株価", "et"],
    }
    texts_df = spark.createDataFrame(
        [(text,) for text in expected], "text string"
    ).coalesce(1)
    lexicon_df = spark.createDataFrame(
        [("the", True), ("up", False)], "word string, stop_word boolean"
    )
    tokens_df = lexicon.with_content_tokens(texts_df, lexicon_df)
    for batch_rows in (1, 5):
        with settings(spark, execution_arrow_maxRecordsPerBatch=batch_rows):
            assert dict(tokens_df.select("*").collect()) == expected
    assert "regexp" not in get_executed_plan(tokens_df)
