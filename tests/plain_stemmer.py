"""Reference implementation of the English Snowball stemmer, without regular expressions."""

from starsift.functions import stemming as tables

VOWELS = set("aeiouy")


def _region_after(word: str, start: int) -> int:
    for i in range(start + 1, len(word)):
        if word[i - 1] in VOWELS and word[i] not in VOWELS:
            return i + 1
    return len(word)


def _ends_with_short_syllable(word: str) -> bool:
    cv_pattern = "".join("v" if letter in VOWELS else "c" for letter in word)
    return cv_pattern == "vc" or (cv_pattern.endswith("cvc") and word[-1] not in "wxY")


def _split_suffix(word: str, suffixes) -> tuple[str, str]:
    suffix = max((s for s in suffixes if word.endswith(s)), key=len, default="")
    return word[: len(word) - len(suffix)], suffix


def stem(word: str) -> str:
    if len(word) <= 2 or word in tables.INVARIANT_WORDS:
        return word
    if word in tables.IRREGULAR_STEMS:
        return tables.IRREGULAR_STEMS[word]
    letters = list(word)
    for i, letter in enumerate(letters):
        if letter == "y" and (i == 0 or letters[i - 1] in VOWELS):
            letters[i] = "Y"
    word = "".join(letters)
    r1 = next(
        (len(p) for p in tables.R1_PREFIXES if word.startswith(p)),
        _region_after(word, 0),
    )
    r2 = _region_after(word, r1)

    base, suffix = _split_suffix(word, ("sses", "ied", "ies", "s", "us", "ss"))
    if suffix == "sses":
        word = base + "ss"
    elif suffix in ("ied", "ies"):
        word = base + ("i" if len(base) > 1 else "ie")
    elif suffix == "s" and VOWELS & set(base[:-1]):
        word = base
    if word in tables.INVARIANT_SINGULARS:
        return word

    base, suffix = _split_suffix(word, ("eed", "eedly", "ed", "edly", "ing", "ingly"))
    if suffix in ("eed", "eedly"):
        word = base + "ee" if len(base) >= r1 else word
    elif suffix and VOWELS & set(base):
        word = base
        if word.endswith(("at", "bl", "iz")):
            word += "e"
        elif word.endswith(("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")):
            word = word[:-1]
        elif r1 >= len(word) and _ends_with_short_syllable(word):
            word += "e"

    if len(word) > 2 and word[-1] in "yY" and word[-2] not in VOWELS:
        word = word[:-1] + "i"

    base, suffix = _split_suffix(word, tables.STEP_2_SUFFIXES)
    valid_endings = {"ogi": "l", "li": "cdeghkmnrt"}.get(suffix)
    if (
        suffix
        and len(base) >= r1
        and (valid_endings is None or base[-1] in valid_endings)
    ):
        word = base + tables.STEP_2_SUFFIXES[suffix]

    base, suffix = _split_suffix(word, tables.STEP_3_SUFFIXES)
    if suffix and len(base) >= (r2 if suffix == "ative" else r1):
        word = base + tables.STEP_3_SUFFIXES[suffix]

    base, suffix = _split_suffix(word, tables.STEP_4_SUFFIXES)
    if suffix and len(base) >= r2 and (suffix != "ion" or base[-1] in "st"):
        word = base

    base = word[:-1]
    if word[-1] == "e" and (
        len(base) >= r2 or (len(base) >= r1 and not _ends_with_short_syllable(base))
    ):
        word = base
    elif word.endswith("ll") and len(base) >= r2:
        word = base
    return word.lower()
