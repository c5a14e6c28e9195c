import random
from collections import defaultdict

from pyspark.sql.functions import col

from starsift.functions import stemming
from starsift.operators.text import stem_tokens
from starsift.plans.text import stem_corpus
from starsift.plans.vocabulary import stem_counts
from tests import plain, plain_stemmer
from tests.support import assert_same_rows, create_df, records, to_tuples

# Words and their stems under the published algorithm.
PUBLISHED_STEMS = """
    consign:consign consigned:consign consignment:consign consistency:consist
    consistently:consist consolation:consol consolatory:consolatori consolidated:consolid
    consolingly:consol conspicuously:conspicu conspiracy:conspiraci conspirators:conspir
    constable:constabl constancy:constanc knackeries:knackeri knaves:knave kneeling:kneel
    knees:knee knightly:knight knitting:knit knives:knive knocker:knocker running:run
    generously:generous skies:sky ties:tie cries:cri gas:gas gaps:gap kiwis:kiwi this:this
    luxuriated:luxuri hopping:hop hoping:hope cry:cri by:by say:say agreed:agre feed:feed
    communism:communism innings:inning exceeds:exceed dying:die news:news yes:yes
"""


def stem_words(spark, words) -> dict[str, str]:
    df = create_df(spark, [(word,) for word in words], "word string")
    return dict(to_tuples(df.select("word", stemming.stem(col("word")).alias("stem"))))


def test_published_examples(spark):
    expected = dict(pair.split(":") for pair in PUBLISHED_STEMS.split())
    assert stem_words(spark, expected) == expected
    assert {word: plain_stemmer.stem(word) for word in expected} == expected


def test_synthetic_words_with_multiple_suffixes(spark):
    rng = random.Random(0)
    suffixes = [
        *stemming.STEP_2_SUFFIXES,
        *stemming.STEP_3_SUFFIXES,
        *stemming.STEP_4_SUFFIXES,
    ]
    suffixes += (
        "sses ied ies s us ss eed eedly ed edly ing ingly y e l ll at bl iz tt".split()
        * 2
    )
    words = {
        rng.choice(["", "", "", "", *stemming.R1_PREFIXES])
        + "".join(rng.choices("aeiouyybdlnstwx", k=rng.randrange(6)))
        + "".join(rng.choices(suffixes, k=rng.randint(1, 3)))
        for _ in range(60_000)
    } | {"ab" * 16_000 + "ing"}
    assert stem_words(spark, words) == {
        word: plain_stemmer.stem(word) for word in words
    }


def test_stems_are_consistent_beyond_shared_stems_limit(spark):
    rows = [(1, ["pools", "pools", "being", "running"]), (2, []), (3, None)]
    df = create_df(spark, rows, "review_id bigint, tokens array<string>")
    stemmed_df = stem_tokens(df, unchanged=["being"], shared_stems=3).select(
        "review_id", "stems"
    )
    assert_same_rows(
        stemmed_df, [(1, ["pool", "pool", "being", "run"]), (2, []), (3, None)]
    )


def test_stem_corpus(spark, data_dir):
    stop_words = plain.load_word_list(data_dir, "base")
    expected = []
    for review in records(data_dir, "reviews"):
        if review["review_text"] is None:
            expected.append((review["review_id"], None, None))
            continue
        words = plain.tokens(review["review_text"])
        stems = [
            word if word in stop_words else plain_stemmer.stem(word) for word in words
        ]
        expected.append((review["review_id"], stems, plain.join_words(stems)))
    assert_same_rows(stem_corpus(spark, data_dir), expected)


def test_stem_counts(spark, data_dir):
    counts_by_stem = defaultdict(dict)
    for word, count in sorted(plain.word_counts(plain.corpus(data_dir)).items()):
        counts_by_stem[plain_stemmer.stem(word)][word] = count
    expected = [
        (s, sum(c.values()), len(c), max(c, key=c.get))
        for s, c in counts_by_stem.items()
    ]
    assert_same_rows(stem_counts(spark, data_dir), expected)
