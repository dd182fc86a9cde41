"""DuckDB SQL reference queries for the tweet jobs."""


def _split_words(text: str) -> str:
    return rf"regexp_extract_all({text}, '[^\s\pZ\x0b\x1c-\x1f\x85]+')"


def _strip_punctuation(text: str) -> str:
    return f"regexp_replace({text}, '[[:punct:]]', '', 'g')"


def _count_entities(text: str) -> str:
    return rf"""
        len(regexp_extract_all({text}, '(^|[^\pL\pN_])[#＃][\pL\pN_]+')) AS hashtag,
        len(regexp_extract_all({text}, '(^|[^\pL\pN_])[@＠][A-Za-z0-9_]+')) AS mention,
        len(regexp_extract_all({text}, '[?¿؟？]')) AS question"""


def _count_urls(text: str) -> str:
    return f"len(list_filter({_split_words(text)}, lambda w: starts_with(w, 'http'))) AS url"


FILLED_TWEETS = """
    SELECT tweet_id, coalesce(keyword, '') AS keyword, coalesce(location, '') AS location,
        coalesce(text, '') AS text, target
    FROM tweets"""

# This query applies the lemmatisation rules forwards, from each corpus word to candidate lemmas.
_WORD_OCCURRENCES = f"""(
    WITH occurrences AS (
        SELECT tweet_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT tweet_id, {_split_words(f"lower({_strip_punctuation('text')})")} AS words FROM tweets)),
    words AS (SELECT DISTINCT word FROM occurrences),
    irregular AS (SELECT word, base FROM verb_lexicon WHERE base IS NOT NULL),
    endings(ending, stem_end) AS (
        VALUES ('s', ''), ('ies', 'y'), ('es', 'e'), ('es', ''), ('ed', 'e'), ('ed', ''),
            ('ing', 'e'), ('ing', '')),
    candidates AS (
        SELECT word, word AS candidate FROM words
        UNION ALL SELECT word, base FROM irregular
        UNION ALL SELECT word, left(word, length(word) - length(ending)) || stem_end
        FROM words JOIN endings ON ends_with(word, ending)
        WHERE word NOT IN (SELECT word FROM irregular)),
    lemmas AS (
        SELECT word, first(candidate ORDER BY length(candidate), candidate) AS lemma
        FROM candidates
        WHERE candidate IN (SELECT word FROM verb_lexicon WHERE base IS NULL AND word <> '')
        GROUP BY word)
    SELECT tweet_id, place, word, coalesce(lemma, word) AS lemma,
        word NOT IN (SELECT word FROM stop_words) AS kept
    FROM occurrences LEFT JOIN lemmas USING (word))"""


def _collect_words(column: str, condition: str) -> str:
    return f"""
        SELECT tweet_id, coalesce(words, []) AS words FROM tweets LEFT JOIN (
            SELECT tweet_id, list({column} ORDER BY place) AS words
            FROM {_WORD_OCCURRENCES} WHERE {condition} GROUP BY tweet_id) USING (tweet_id)"""


_CLEANED = f"""(
    SELECT * REPLACE (replace(keyword, '%20', ' ') AS keyword),
        coalesce(array_to_string(words, ' '), '') AS clean_text
    FROM ({FILLED_TWEETS}) JOIN ({_collect_words("lemma", "kept")}) USING (tweet_id))"""

FEATURE_TABLE = f"""
    SELECT tweet_id, keyword, location, clean_text, target, length(clean_text) AS chars,
        len(cleaned.words) AS words, len(list_distinct(cleaned.words)) AS unique_words,
        length(clean_text) / nullif(len(cleaned.words), 0) AS word_length,
        {_count_entities("text")}, {_count_urls("clean_text")}
    FROM {_CLEANED} AS cleaned"""

CLEAN_TEXT = f"SELECT tweet_id, clean_text FROM {_CLEANED}"

VERB_LEMMAS = f"""
    SELECT word, lemma, count(*) AS occurrences FROM {_WORD_OCCURRENCES} WHERE kept GROUP BY ALL"""

LEMMA_COUNTS = f"""
    SELECT target, lemma, count(*) AS occurrences
    FROM {_WORD_OCCURRENCES} JOIN tweets USING (tweet_id) WHERE kept AND target IN (0, 1) GROUP BY ALL"""

ENTITY_COUNTS = f"""
    SELECT tweet_id, counted_on, {_count_entities("counted")}, {_count_urls("counted")}
    FROM (
        SELECT tweet_id, unnest(['raw', 'clean']) AS counted_on,
            unnest([text, clean_text]) AS counted
        FROM {_CLEANED})"""

KEYWORD_PROFILE = f"""
    SELECT keyword, count(*) AS tweets, count(*) FILTER (target IN (0, 1)) AS labelled,
        avg(target) FILTER (target IN (0, 1)) AS disaster_share,
        avg(chars) AS mean_chars, avg(words) AS mean_words, avg(unique_words) AS mean_unique_words,
        avg(word_length) AS mean_word_length, avg(hashtag) AS mean_hashtag,
        avg(mention) AS mean_mention, avg(question) AS mean_question, avg(url) AS mean_url
    FROM ({FEATURE_TABLE}) GROUP BY keyword"""

TWEETS_WITH_LOCATION = f"{FILLED_TWEETS} WHERE tweets.location IS NOT NULL"

APPLIED_RULES = f"""
    SELECT tweet_id, replace(keyword, '%20', ' ') AS keyword,
        coalesce(len(list_distinct({_split_words("text")})), 0) AS unique_words
    FROM tweets"""

EXPORTED = """
    SELECT tweet_id, nullif(keyword, '') AS keyword, nullif(location, '') AS location,
        nullif(text, '') AS text, target
    FROM tweets"""

_STANDALONE_TOKEN_PATTERN = (
    r"\[(?:PAD|UNK|CLS|SEP|MASK)\]|[[:punct:]\pP\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}"
    r"\x{F900}-\x{FAFF}\x{20000}-\x{2A6DF}\x{2A700}-\x{2CEAF}\x{2F800}-\x{2FA1F}]"
)
_CONTROL_CHAR_PATTERN = r"[\x00-\x08\x0b\x0c\x0e-\x1f\x7f-\x9f\p{Cf}\p{Co}\x{FFFD}]"


def _lookup_token_id(token: str) -> str:
    return f"(SELECT token_id FROM subword_vocab WHERE token = '{token}')"


def build_encoding_sql(source: str, text_col: str) -> str:
    """Build a subquery that adds WordPiece IDs and fixed-length encoder inputs to ``source``."""
    spaced = rf"regexp_replace(coalesce({text_col}, ''), '({_STANDALONE_TOKEN_PATTERN})', ' \1 ', 'g')"
    words = _split_words(
        f"regexp_replace({spaced}, '{_CONTROL_CHAR_PATTERN}', '', 'g')"
    )
    return f"""(
        WITH RECURSIVE source AS MATERIALIZED (SELECT *, {words} AS parts FROM {source}),
        placed AS (
            SELECT tweet_id, unnest(parts) AS part, generate_subscripts(parts, 1) AS place
            FROM source),
        parts AS (SELECT DISTINCT part FROM placed WHERE length(part) <= 100),
        spans AS (
            SELECT part, start, unnest(range(start, length(part) + 1)) AS stop
            FROM (SELECT part, unnest(range(1, length(part) + 1)) AS start FROM parts)),
        longest AS MATERIALIZED (
            SELECT part, start, max(stop) AS stop, arg_max(token_id, stop) AS token_id
            FROM spans JOIN subword_vocab ON token = if(start > 1, '##', '') || part[start:stop]
            GROUP BY part, start),
        walk AS (
            SELECT part, 1::BIGINT AS start, []::BIGINT[] AS ids FROM parts
            UNION ALL
            SELECT part, stop + 1, list_append(ids, token_id)
            FROM walk JOIN longest USING (part, start)),
        texts AS (
            SELECT tweet_id, flatten(list(coalesce(ids, [{_lookup_token_id("[UNK]")}]) ORDER BY place)) AS ids
            FROM placed LEFT JOIN (SELECT * FROM walk WHERE start > length(part)) USING (part)
            GROUP BY tweet_id),
        wrapped AS (
            SELECT source.* EXCLUDE (parts), coalesce(ids, []) AS piece_ids,
                [{_lookup_token_id("[CLS]")}] || piece_ids[1:23] || [{_lookup_token_id("[SEP]")}] AS used
            FROM source LEFT JOIN texts USING (tweet_id))
        SELECT * EXCLUDE (used), list_resize(used, 25, {_lookup_token_id("[PAD]")}) AS input_ids,
            repeat([0], 25) AS token_type_ids,
            list_resize(repeat([1], len(used)), 25, 0) AS attention_mask
        FROM wrapped)"""


_ENCODED = build_encoding_sql(_CLEANED, "clean_text")

SUBWORD_IDS = f"""
    SELECT tweet_id, piece_ids, len(piece_ids) AS pieces FROM {build_encoding_sql("tweets", "text")}"""

KEYWORD_AND_TEXT = (
    f"SELECT tweet_id, keyword || '[SEP]' || clean_text AS inputs FROM {_CLEANED}"
)

KEYWORD_INPUTS = f"SELECT * EXCLUDE (piece_ids) FROM {build_encoding_sql(f'({KEYWORD_AND_TEXT})', 'inputs')}"

TRUNCATION_REPORT = f"""
    SELECT *, tweets * greatest(pieces - 23, 0) AS cut_pieces,
        tweets * greatest(23 - pieces, 0) AS padding,
        sum(tweets) OVER (ORDER BY pieces) / sum(tweets) OVER () AS share_up_to
    FROM (
        SELECT len(piece_ids) AS pieces, count(*) AS tweets,
            sum(len(list_filter(piece_ids, lambda id: id = unknown_id)))::BIGINT AS unknown_pieces
        FROM (SELECT piece_ids, {_lookup_token_id("[UNK]")} AS unknown_id FROM {_ENCODED}) GROUP BY 1)"""

ORDERED_BATCHES = f"""
    SELECT batch_id, count(*) AS batch_size, list(tweet_id ORDER BY tweet_id) AS tweet_ids,
        list(target ORDER BY tweet_id) AS targets, list(input_ids ORDER BY tweet_id) AS input_ids,
        list(attention_mask ORDER BY tweet_id) AS attention_masks
    FROM (
        SELECT *, (row_number() OVER (ORDER BY tweet_id) - 1) // 16 AS batch_id
        FROM {_ENCODED} WHERE target IN (0, 1))
    GROUP BY batch_id"""

VOCABULARY_USE = f"""
    SELECT token, token_id, count(tweet_id) AS occurrences
    FROM subword_vocab LEFT JOIN (
        SELECT tweet_id, unnest(input_ids) AS token_id FROM {_ENCODED} WHERE target IN (0, 1))
        USING (token_id)
    GROUP BY token, token_id"""


def build_tensor_sql(name: str) -> str:
    """Build a subquery that selects the named tensor's values from ``layer_weights``."""
    return f"(SELECT weights FROM layer_weights WHERE tensor = '{name}')"


HEAD_SCORES = f"""
    WITH vectors AS (
        SELECT DISTINCT tweet_id, states[1]::DOUBLE[] AS x,
            {build_tensor_sql("tweet_head/kernel")} AS kernel, {build_tensor_sql("tweet_head/bias")} AS bias
        FROM tweet_states),
    scored AS (
        SELECT tweet_id, CASE WHEN len(x) = 16 AND list_count(x) = 16 THEN
            list_transform(bias, lambda b, k:
                b + list_sum(list_transform(x, lambda v, i: v * kernel[3 * (i - 1) + k])))
            END AS z
        FROM vectors),
    raised AS (SELECT *, list_transform(z, lambda s: exp(s - list_max(z))) AS powers FROM scored)
    SELECT tweet_id, list_transform(powers, lambda p: p / list_sum(powers)) AS probability,
        list_position(z, list_max(z)) - 1 AS prediction
    FROM raised"""

AS_TEXT = f"SELECT tweet_id, text, coalesce(target::VARCHAR, '') AS target FROM ({FILLED_TWEETS})"
DECODED_KEYWORDS = (
    f"SELECT tweet_id, replace(keyword, '%20', ' ') AS keyword FROM ({FILLED_TWEETS})"
)
WITHOUT_PUNCTUATION = (
    f"SELECT tweet_id, {_strip_punctuation('text')} AS text FROM ({FILLED_TWEETS})"
)
LOWERCASE = f"SELECT tweet_id, lower(text) AS text FROM ({FILLED_TWEETS})"
RAW_WORDS = f"SELECT tweet_id, {_split_words('text')} AS words FROM ({FILLED_TWEETS})"
WITHOUT_STOP_WORDS = _collect_words("word", "kept")
AS_LEMMAS = _collect_words("lemma", "true")
CHAR_COUNTS = f"SELECT tweet_id, chars FROM ({FEATURE_TABLE})"
WORD_COUNTS = f"SELECT tweet_id, words FROM ({FEATURE_TABLE})"
UNIQUE_WORD_COUNTS = f"SELECT tweet_id, unique_words FROM ({FEATURE_TABLE})"
WORD_LENGTHS = f"SELECT tweet_id, word_length FROM ({FEATURE_TABLE})"
HASHTAG_COUNTS = f"SELECT tweet_id, hashtag FROM ({FEATURE_TABLE})"
MENTION_COUNTS = f"SELECT tweet_id, mention FROM ({FEATURE_TABLE})"
QUESTION_MARK_COUNTS = f"SELECT tweet_id, question FROM ({FEATURE_TABLE})"
URL_COUNTS = f"SELECT tweet_id, url FROM ({FEATURE_TABLE})"
CLEANED_PIECE_IDS = f"SELECT tweet_id, piece_ids FROM {_ENCODED}"
FIXED_LENGTH_INPUTS = (
    f"SELECT tweet_id, input_ids, token_type_ids, attention_mask FROM {_ENCODED}"
)
