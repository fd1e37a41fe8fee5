"""Helpers for generating test text in synthetic languages."""

SYLLABLES = {
    "aa": ["the", "ing", "st", "wh", "and", "ou", "er"],
    "bb": ["sch", "ung", "ä", "ein", "keit", "ge", "er"],
    "cc": ["ción", "os", "ñ", "que", "ado", "la", "er"],
    "dd": ["жи", "ско", "на", "при", "ов", "ый", "ст"],
}


def generate_prose(rng, n_words, language="aa"):
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(word + rng.choice(["", "", "", "", ",", "."]) for word in words)


def apply_random_edits(rng, text, n_edits):
    """Return the text with random word substitutions, deletions and insertions."""
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[f"x{rng.randrange(10**6)}"], [], [words[index], "new"]]
        )
    return " ".join(words)


def collect_sorted_tuples(df):
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
