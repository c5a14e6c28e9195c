"""Default stop words, used when no custom list is provided."""

from pyspark.ml.feature import StopWordsRemover

# Tokens left over from English contractions after apostrophes are replaced with spaces.
CONTRACTION_FRAGMENTS = """
    d ll m o re ve y ain aren couldn didn doesn hadn hasn haven isn ma mightn mustn needn shan
    shouldn wasn weren won wouldn
""".split()


def english_stop_words() -> list[str]:
    """Return the classic English stop words: Spark's list through ``now``, plus fragments."""
    words = StopWordsRemover.loadDefaultStopWords("english")
    return words[: words.index("now") + 1] + CONTRACTION_FRAGMENTS
