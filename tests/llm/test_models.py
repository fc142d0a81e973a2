"""Models are judged by rows that they did not learn from."""

import random

from martflow.llm.language_id import character_ngrams, fit, letter_table, predict
from martflow.llm import quality_model

SYLLABLES = {"aa": ["lo", "ri", "mu", "ta"], "bb": ["sch", "ung", "ein", "ich"], "cc": ["eau", "oux", "tion", "é"]}


def prose(rng, language, words):
    return " ".join("".join(rng.choice(SYLLABLES[language]) for _ in range(rng.randint(1, 3))) for _ in range(words))


def test_language_of_new_texts(spark, odd_docs, no_docs):
    rng = random.Random(6)
    rows = [(i, prose(rng, lang, rng.randint(4, 60)), lang) for i in range(900) for lang in [rng.choice(list(SYLLABLES))]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit(docs.where("doc_id < 600"))
    assert (model.weights == 0).mean() > 0.9
    new = predict(docs.where("doc_id >= 600"), model).collect()
    assert sum(r.lang == r.lang_pred for r in new) >= 0.97 * len(new)
    assert all(0 <= r.score <= 1 for r in new)
    odd = predict(odd_docs.select("doc_id", "text"), model).collect()
    assert len(odd) == odd_docs.count()
    assert {r.lang_pred for r in odd if r.doc_id in (0, 1, 2)} == {"und"}
    assert {r.lang_pred for r in predict(odd_docs, fit(no_docs)).collect()} == {"und"}


def test_quality_of_new_texts(spark, odd_docs, no_docs):
    """A text is good if its two marker words agree, which no single word tells."""
    rng = random.Random(9)
    rows = []
    for i in range(2400):
        a, b = rng.random() < 0.5, rng.random() < 0.5
        rows.append((i, f"{'red' if a else 'blue'} {'round' if b else 'flat'} {prose(rng, 'aa', 1)}", 10.0, int(a == b)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, length double, quality int")
    model = quality_model.fit(docs.drop("quality"), docs.select("doc_id", "quality").where("doc_id < 1800"))
    new = quality_model.score(docs.where("doc_id >= 1800"), model).collect()
    assert sum((r.score >= 0.5) == (r.quality == 1) for r in new) >= 0.9 * len(new)
    odd = odd_docs.withColumn("length", odd_docs.n_chars.cast("double"))
    assert quality_model.score(odd, model).count() == odd_docs.count()
    empty = quality_model.fit(docs.limit(0).drop("quality"), docs.limit(0).select("doc_id", "quality"))
    assert {r.score for r in quality_model.score(odd, empty).collect()} == {0.5}


def test_language_does_not_depend_on_other_texts():
    letters = letter_table()
    alone = character_ngrams(["de"], letters)[0].tolist()
    for texts in (["de", "xyz"], ["de", None], ["q", "de"], ["", "de", "a b"]):
        grams, bounds = character_ngrams(texts, letters)
        at = texts.index("de")
        assert grams[bounds[at]:bounds[at + 1]].tolist() == alone
