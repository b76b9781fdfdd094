"""Test Naive Bayes on raw term counts against hand-computed values, dense NumPy references and TF-IDF."""

import json
from itertools import product

import pytest
from tickertone.models.text.term_model import Vocabulary
from tickertone.operators.tfidf import CLEAN_TEXT_RULES


def test_unknown_weighting_is_rejected(spark):
    with pytest.raises(ValueError, match="Unknown weighting 'binary'"):
        Vocabulary.fit(spark.range(0), CLEAN_TEXT_RULES, 0, "binary")
