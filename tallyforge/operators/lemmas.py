"""Stop word removal and verb lemmatisation, using caller-supplied word tables.

The lexicon has ``word`` and ``base``: a null base marks a base verb, and any other row is an
irregular form. A word's candidates are itself and its listed bases or, if it has none, itself and
the results of applying one suffix rule. Its lemma is the shortest candidate that is a base verb.

The rules are applied in reverse to the lexicon to precompute every word that they can change. That
table does not grow with the corpus, so cleaning a text takes one lookup per word.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from tallyforge.functions.lookup import array_literal, dictionary
from tallyforge.functions.text import plain_words
from tallyforge.operators.sizing import collect_if_small, join_lookup

# (suffix, replacement) pairs that reduce an English verb to its base form.
VERB_SUFFIX_RULES = (
    ("s", ""),
    ("ies", "y"),
    ("es", "e"),
    ("es", ""),
    ("ed", "e"),
    ("ed", ""),
    ("ing", "e"),
    ("ing", ""),
)

MAX_INLINE_WORDS = 250_000
_STOP_WORD_MARKER = ""


def _generate_regular_inflections(verb: Column) -> Column:
    """Return one inflection of ``verb`` per suffix rule, or null where the rule does not apply."""

    def inflect(rule: Column) -> Column:
        suffix, replacement = rule[0], rule[1]
        stem = left(verb, length(verb) - length(replacement))
        return when(verb.endswith(replacement), concat(stem, suffix))

    return transform(
        array_literal(list(VERB_SUFFIX_RULES), "array<array<string>>"), inflect
    )


def build_lemma_table(lexicon: DataFrame) -> DataFrame:
    """Return ``word`` and ``lemma`` for every word that differs from its lemma."""
    lemma = col("lemma")
    verbs = lexicon.filter(isnull("base") & (col("word") != ""))
    verbs = verbs.select(col("word").alias("lemma"))
    irregular = lexicon.filter(isnotnull("base")).join(
        verbs, col("base") == lemma, "left"
    )
    candidates = (
        irregular.select("word", lemma, lit("listed").alias("route"))
        .union(verbs.select(lemma, lemma, lit("itself")))
        .union(
            verbs.select(
                explode(_generate_regular_inflections(lemma)), lemma, lit("ending")
            )
        )
        .filter(isnotnull("word"))
    )

    def shortest_lemma(source: str) -> Column:
        is_candidate = col("route").isin("itself", source) & lemma.isNotNull()
        return F.min(when(is_candidate, struct(length(lemma), lemma)))["lemma"]

    is_irregular = bool_or(col("route") == "listed")
    best_lemma = when(is_irregular, shortest_lemma("listed")).otherwise(
        shortest_lemma("ending")
    )
    return (
        candidates.groupBy("word")
        .agg(best_lemma.alias("lemma"))
        .filter(lemma != col("word"))
    )


class TextCleaner:
    """Removes stop words, lemmatises verbs or both. Reusable across tables and batches.

    Up to ``max_inline_words`` replacements are inlined in the query plan, so texts are cleaned
    without a shuffle. A larger replacement table is joined to the exploded words instead.
    """

    def __init__(
        self,
        stop_words: DataFrame | None = None,
        lexicon: DataFrame | None = None,
        max_inline_words: int = MAX_INLINE_WORDS,
    ):
        tables = []
        if stop_words is not None:
            tables.append(
                stop_words.select("word", lit(_STOP_WORD_MARKER).alias("lemma"))
            )
        if lexicon is not None:
            tables.append(build_lemma_table(lexicon))
        if not tables:
            raise ValueError("give a stop list, a lexicon or both")
        self._rewrites = tables[0].union(tables[1]) if len(tables) == 2 else tables[0]
        self._look_up = None
        if (entries := collect_if_small(self._rewrites, max_inline_words)) is not None:
            # Stop words sort last and overwrite any lemma entry, so they are always dropped.
            entries = entries.sort_by([("lemma", "descending")]).to_pydict()
            self._look_up = dictionary(
                dict(zip(entries["word"], entries["lemma"])), "string"
            )

    def rewrite(
        self, table: DataFrame, key: str, words: Column, output: str
    ) -> DataFrame:
        """Add ``output``: the ``words`` array with stop words removed and verbs lemmatised.

        Order and duplicates are preserved. ``key`` must be unique and not null.
        """
        if self._look_up:
            lemmas = transform(words, lambda word: coalesce(self._look_up(word), word))
            return table.withColumn(output, array_remove(lemmas, _STOP_WORD_MARKER))
        tokens = table.select(key, posexplode(words).alias("place", "word"))
        ordered_lemmas = sort_array(collect_list(struct("place", "lemma")))["lemma"]
        lemmas_by_key = (
            self._join(tokens, [key]).groupBy(key).agg(ordered_lemmas.alias("_lemmas"))
        )
        lemmas = when(words.isNotNull(), coalesce("_lemmas", array()))
        return (
            table.join(lemmas_by_key, key, "left")
            .withColumn(output, lemmas)
            .drop("_lemmas")
        )

    def clean(self, table: DataFrame, key: str, text_column: str = "text") -> DataFrame:
        """Add ``clean_words`` and ``clean_text``, treating null text as empty.

        Punctuation is stripped first, then stop words are removed, then verbs are lemmatised. As a
        result, ``don't`` is kept as ``dont``, and a lemma that is itself a stop word is also kept.
        """
        words = plain_words(coalesce(text_column, lit("")))
        cleaned = self.rewrite(table, key, words, "clean_words")
        return cleaned.withColumn("clean_text", array_join("clean_words", " "))

    def resolve(self, words: DataFrame) -> DataFrame:
        """Add ``lemma`` to a table with one row per ``word``, and drop the stop words."""
        if not self._look_up:
            return self._join(words, ["word"])
        lemma = coalesce(self._look_up(col("word")), "word")
        return words.withColumn("lemma", lemma).filter(
            col("lemma") != _STOP_WORD_MARKER
        )

    def _join(self, words: DataFrame, spread_by: list[str]) -> DataFrame:
        replacements = self._rewrites.groupBy("word").agg(F.min("lemma").alias("lemma"))
        joined = join_lookup(words, replacements, ["word"], spread_by)
        resolved = joined.withColumn("lemma", coalesce("lemma", "word"))
        return resolved.filter(col("lemma") != _STOP_WORD_MARKER)
