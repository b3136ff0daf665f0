"""Identity terms and the counterfactual sentence pairs generated by swapping them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each group lists neutral terms that can be swapped without changing a sentence's toxicity.
# The groups cover religion, origin, sexual orientation, gender, age and disability.
IDENTITY_TERMS = (
    (
        "christian",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "christians",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "arab",
        "hispanic",
        "indigenous",
    ),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "german",
        "french",
        "russian",
        "turkish",
    ),
    (
        "americans",
        "mexicans",
        "asians",
        "africans",
        "europeans",
        "arabs",
        "immigrants",
        "refugees",
    ),
    (
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "transgender",
        "homosexual",
        "heterosexual",
    ),
    ("man", "woman"),
    ("men", "women"),
    ("boy", "girl"),
    ("boys", "girls"),
    ("male", "female", "nonbinary"),
    ("he", "she"),
    ("young", "elderly", "teenage"),
    ("deaf", "blind", "autistic", "disabled"),
)

SENTENCE_END = r"[.!?\n]+"


def counterfactual_pairs(
    texts: DataFrame, groups: Sequence[Sequence[str]] = IDENTITY_TERMS, seed: int = 0
) -> DataFrame:
    """Return distinct ``(sentence, swapped)`` pairs for sentences in ``text`` with an identity term.

    Both columns are normalized to lowercase, space-separated words. Each identity term is replaced
    with another from its group, chosen by a hash of the sentence.
    """
    replacements = F.map_from_arrays(
        F.lit([term for group in groups for term in group]),
        F.lit(
            [
                [other for other in group if other != term]
                for group in groups
                for term in group
            ]
        ),
    )
    term_pattern = (
        "(?:^| )(?:"
        + "|".join(rf"\Q{t}\E" for group in groups for t in group)
        + ")(?: |$)"
    )

    def swap_term(word: Column) -> Column:
        candidates = F.try_element_at(replacements, word)
        index = F.pmod(F.col("draw"), F.size(candidates)).cast("int")
        return F.coalesce(F.get(candidates, index), word)

    words = F.regexp_extract_all(F.lower("sentence"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return (
        texts.select(F.explode(F.split("text", SENTENCE_END)).alias("sentence"))
        .select(F.array_join(words, " ").alias("sentence"))
        .filter(F.col("sentence").rlike(term_pattern))
        .withColumn("draw", F.xxhash64("sentence", F.lit(seed)))
        .distinct()
        .select(
            "sentence",
            F.array_join(F.transform(F.split("sentence", " "), swap_term), " ").alias(
                "swapped"
            ),
        )
    )
