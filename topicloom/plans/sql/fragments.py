"""Shared SQL fragments. Each transforms a relation with an ``id`` column into another relation."""

TOKEN = r"'[\p{L}\p{N}]+|[^\p{L}\p{N} \t\n\r]+'"
PUNCTUATION = r"""'!"#$%&''()*+,-./:;<=>?@[\]^_`{|}~'"""
CORPUS_ORDER = """
    list_position(['web_stories', 'feed_titles', 'radio_headlines', 'press_articles', 'city_headlines'], source),
    record_id
"""


def lemmas(texts: str) -> str:
    """Build SQL that lemmatizes text: (id, text) -> (id, tokens)."""
    return f"""(
        WITH input AS (SELECT id, regexp_extract_all(text, {TOKEN}) AS found FROM {texts}),
        kept AS (
            SELECT id, list(coalesce(lemma, lower(token)) ORDER BY position) AS tokens
            FROM (SELECT id, unnest(found) AS token, generate_subscripts(found, 1) AS position FROM input)
            LEFT JOIN lexicon ON word = lower(token)
            WHERE length(token) >= 3 AND NOT contains({PUNCTUATION}, token)
                AND token NOT IN (SELECT word FROM lexicon WHERE lemma_stop)
            GROUP BY id
        )
        SELECT id, coalesce(tokens, []) AS tokens FROM input LEFT JOIN kept USING (id)
    )"""


def content_tokens(texts: str) -> str:
    """Build SQL that extracts the tokens used for word vector averaging: (id, text) -> (id, tokens)."""
    return f"""(
        WITH input AS (SELECT id, regexp_extract_all(lower(text), {TOKEN}) AS found FROM {texts}),
        kept AS (
            SELECT id, string_agg(token, ' ') AS joined
            FROM (SELECT id, unnest(found) AS token FROM input)
            WHERE length(token) >= 3 AND token NOT IN (SELECT word FROM lexicon WHERE vector_stop)
            GROUP BY id
        )
        SELECT id, regexp_extract_all(translate(coalesce(joined, ''), {PUNCTUATION}, ''), {TOKEN}) AS tokens
        FROM input LEFT JOIN kept USING (id)
    )"""


def _vector_sums(token_lists: str, vector_col: str, dim: int) -> str:
    return f"""(
        WITH lists AS (SELECT * FROM {token_lists}),
        numbers AS (
            SELECT id, unnest({vector_col})::DOUBLE AS number, unnest(range({dim})) AS axis
            FROM (SELECT id, unnest(tokens) AS word FROM lists) JOIN lexicon USING (word)
            WHERE {vector_col} IS NOT NULL
        ),
        sums AS (
            SELECT id, max(n) AS n_known, list(total ORDER BY axis) AS total
            FROM (SELECT id, axis, count(*) AS n, sum(number) AS total FROM numbers GROUP BY ALL)
            GROUP BY id
        )
        SELECT id, len(tokens)::INT AS n_tokens, coalesce(n_known, 0)::INT AS n_known,
            coalesce(total, list_resize([]::DOUBLE[], {dim}, 0)) AS total
        FROM lists LEFT JOIN sums USING (id)
    )"""


def mean_vectors(token_lists: str) -> str:
    """Build SQL that averages word vectors: (id, tokens) -> (id, n_tokens, n_known, vector)."""
    return f"""(
        SELECT id, n_tokens, n_known, [x / greatest(n_tokens, 1) FOR x IN total] AS vector
        FROM {_vector_sums(token_lists, "word_vector", 300)}
    )"""


def sentence_vectors(texts: str) -> str:
    """Build SQL that computes L2-normalized sentence embeddings: (id, text) -> (id, n_known, vector)."""
    tokens = (
        f"(SELECT id, regexp_extract_all(lower(text), {TOKEN}) AS tokens FROM {texts})"
    )
    return f"""(
        SELECT id, n_known, [if(norm = 0, 0, x / norm) FOR x IN total] AS vector
        FROM (SELECT *, sqrt(list_dot_product(total, total)) AS norm FROM {_vector_sums(tokens, "encoder_vector", 384)})
    )"""


def similarities(texts: str, catalog: str = "topics") -> str:
    """Build SQL that computes the cosine similarity of each text to every topic.

    Maps (id, text) to (id, n_known, is_zero, topic_idx, topic, cosine, score).
    """
    topic_vectors = sentence_vectors(
        f"(SELECT {{topic_idx: topic_idx, topic: topic}} AS id, topic AS text FROM {catalog})"
    )
    return f"""(
        SELECT text.id, text.n_known, list_dot_product(text.vector, text.vector) = 0 AS is_zero,
            name.id.topic_idx, name.id.topic, list_dot_product(text.vector, name.vector) AS cosine,
            if(abs(cosine) < 1e-9, 0, cosine) AS score
        FROM {sentence_vectors(texts)} AS text, {topic_vectors} AS name
    )"""


def best(scores: str) -> str:
    """Build SQL that selects the top-scoring ``similarities`` row per id, breaking ties by lowest ``topic_idx``."""
    return f"""(
        SELECT * FROM (SELECT * FROM {scores} QUALIFY score >= max(score) OVER (PARTITION BY id) - 1e-9)
        QUALIFY topic_idx = min(topic_idx) OVER (PARTITION BY id)
    )"""


def nearest_centers(token_lists: str) -> str:
    """Build SQL that finds the nearest k-means center: (id, tokens) -> (id, cluster, squared_distance)."""
    return f"""(
        SELECT id, cluster::INT AS cluster, list_distance(vector, center) ** 2 AS squared_distance
        FROM {mean_vectors(token_lists)}, (SELECT n AS cluster, slice AS center FROM {_tensor_slices("kmeans.centers")})
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY squared_distance, cluster) = 1
    )"""


def _tensor_slices(tensor_name: str) -> str:
    """Build SQL that splits a tensor along its first axis into (n, slice) rows."""
    return f"""(
        SELECT n, weights[n * size + 1 : (n + 1) * size]::DOUBLE[] AS slice
        FROM (
            SELECT unnest(range(shape[1])) AS n, len(weights) // shape[1] AS size, weights
            FROM model_weights WHERE tensor = '{tensor_name}'
        )
    )"""


def _layer(name: str) -> str:
    return f"""(
        SELECT n, weight.slice AS weight, bias.slice[1] AS bias
        FROM {_tensor_slices(f"{name}.weight")} AS weight JOIN {_tensor_slices(f"{name}.bias")} AS bias USING (n)
    )"""


def _block(signals: str, layer_name: str) -> str:
    """Build SQL that applies convolution, ReLU and max pooling to (id, channel, signal) rows."""
    return f"""(
        WITH windows AS (
            SELECT id, start, flatten(list(signal[start + 1 : start + 3] ORDER BY channel)) AS seen
            FROM (SELECT *, unnest(range((len(signal) - 2) // 3 * 3)) AS start FROM {signals})
            GROUP BY ALL
        )
        SELECT id, n AS channel, list(greatest(peak, 0) ORDER BY pool) AS signal
        FROM (
            SELECT id, n, start // 3 AS pool, max(list_dot_product(seen, weight) + bias) AS peak
            FROM windows, {_layer(layer_name)} GROUP BY ALL
        )
        GROUP BY ALL
    )"""


def predictions(vectors: str) -> str:
    """Build SQL that runs the stored network's forward pass: (id, vector) -> (id, logits, predicted_topic)."""
    signals = f"(SELECT id, 0 AS channel, vector::DOUBLE[] AS signal FROM {vectors})"
    return f"""(
        WITH features AS (
            SELECT id, flatten(list(signal ORDER BY channel)) AS seen
            FROM {_block(_block(signals, "conv1"), "conv2")} GROUP BY id
        )
        SELECT id, logits, topic AS predicted_topic
        FROM (
            SELECT id, list(list_dot_product(seen, weight) + bias ORDER BY n) AS logits
            FROM features, {_layer("fc")} GROUP BY id
        )
        JOIN topics ON topic_idx = list_position(logits, list_max(logits)) - 1
    )"""


def json_lines(condition: str) -> str:
    """Build SQL that parses the landed files matching ``condition`` into (path, line, record) rows.

    ``record`` is null unless the line is a valid JSON object.
    """
    return rf"""(
        SELECT path, line, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{{') THEN line::JSON END AS record
        FROM (SELECT path, unnest(regexp_split_to_array(content, '\r?\n')) AS line FROM landed_files WHERE {condition})
        WHERE regexp_matches(line, '[^ \t]')
    )"""
