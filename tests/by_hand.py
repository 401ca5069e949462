"""Row-by-row Python reference implementation that computes expected test results. Shares no code with the library."""

from __future__ import annotations

import csv
import io
import json
import re
import string
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from datetime import datetime
from functools import cached_property
from pathlib import Path
from types import SimpleNamespace as Row

import numpy as np
import pyarrow.parquet as pq
import regex

# Patterns for tokens, URLs and decimal literals.
TOKEN = regex.compile(r"[\p{L}\p{N}]+|[^\p{L}\p{N} \t\n\r]+")
LINK = re.compile(
    r"https?://(?:www\.)?[-a-zA-Z0-9@:%._+~#=]{1,256}\.[a-zA-Z0-9()]{1,6}\b[-a-zA-Z0-9()@:%_+.~#?&/=]*"
)
DECIMAL = re.compile(r"[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?")

TEXT_COLUMNS = {
    "web_stories": ["summary", "title"],
    "feed_titles": ["title"],
    "radio_headlines": ["headline_text"],
    "press_articles": ["title"],
    "city_headlines": ["headline_text"],
}

# Manually assigned labels for the production clusters.
CLUSTER_NAMES = [
    "pop culture",
    "finance",
    "politics",
    "breaking news",
    "sports/entertainment",
]


def group_by(rows: Iterable, key: Callable) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def top_n_by_count(counts: Counter, n: int | None = None) -> list[tuple]:
    """Return the top ``n`` (rank, name, count) tuples, ordered by count descending and then by name."""
    top_names = sorted(counts, key=lambda name: (-counts[name], name))[:n]
    return [(rank, name, counts[name]) for rank, name in enumerate(top_names, start=1)]


def first_non_null(*values):
    return next((value for value in values if value is not None), None)


def nulls_first_key(*values) -> list[tuple]:
    return [(value is not None, value) for value in values]


def percent(part: float, total: float) -> float | None:
    return 100 * part / total if total else None


def best(scores: np.ndarray) -> int:
    return int(np.flatnonzero(scores >= scores.max() - 1e-9)[0])


def nearest_center(vector: np.ndarray, centers: np.ndarray) -> tuple[int, float]:
    distances = ((np.asarray(centers) - vector) ** 2).sum(axis=1)
    return int(distances.argmin()), float(distances.min())


def silhouette_scores(vectors: np.ndarray, clusters: np.ndarray) -> np.ndarray:
    """Compute each vector's silhouette score from pairwise squared Euclidean distances."""
    scores = []
    squared_norms = (vectors**2).sum(axis=1)
    masks = {cluster: clusters == cluster for cluster in set(clusters)}
    for vector, label in zip(vectors, clusters):
        distances = squared_norms - 2 * (vectors @ vector) + vector @ vector
        n_peers = masks[label].sum() - 1
        intra_dist = distances[masks[label]].sum() / max(n_peers, 1)
        inter_dist = min(
            distances[mask].mean()
            for cluster, mask in masks.items()
            if cluster != label
        )
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist) if n_peers else 0.0
        )
    return np.array(scores)


def forward(
    tensors: dict[str, np.ndarray], vector: np.ndarray
) -> tuple[np.ndarray, list[tuple], np.ndarray]:
    """Return the logits for one vector, each block's input and activations, and the final feature map."""
    x, blocks = np.asarray(vector, np.float64)[None, :], []
    for name in ("conv1", "conv2"):
        weight = tensors[f"{name}.weight"]
        kernel_size = weight.shape[2]
        length = x.shape[1] - kernel_size + 1
        conv_out = sum(
            weight[:, :, k].copy() @ x[:, k : k + length] for k in range(kernel_size)
        )
        activations = np.maximum(conv_out + tensors[f"{name}.bias"][:, None], 0)
        pool_windows = activations[:, : length // kernel_size * kernel_size].reshape(
            len(weight), -1, kernel_size
        )
        blocks.append((name, x, pool_windows))
        x = np.maximum.reduce([pool_windows[:, :, k] for k in range(kernel_size)])
    return tensors["fc.weight"] @ x.ravel() + tensors["fc.bias"], blocks, x


def loss(logits: np.ndarray, label: int) -> float:
    return float(np.logaddexp.reduce(logits) - logits[label])


def backward(
    tensors: dict[str, np.ndarray], vector: np.ndarray, label: int
) -> dict[str, np.ndarray]:
    """Compute the loss gradients for one example by backpropagation."""
    logits, blocks, features = forward(tensors, vector)
    grad_logits = (
        np.exp(logits - np.logaddexp.reduce(logits)) - np.eye(len(logits))[label]
    )
    grads = {"fc.weight": np.outer(grad_logits, features), "fc.bias": grad_logits}
    grad = (grad_logits @ tensors["fc.weight"]).reshape(features.shape)
    for name, x, pool_windows in reversed(blocks):
        weight, kernel_size = tensors[f"{name}.weight"], pool_windows.shape[2]
        max_mask = (
            np.arange(kernel_size) == pool_windows.argmax(axis=2)[:, :, None]
        ) & (pool_windows > 0)
        grad_conv = (max_mask * grad[:, :, None]).reshape(len(weight), -1)
        windows = [slice(k, k + grad_conv.shape[1]) for k in range(kernel_size)]
        grads[f"{name}.bias"] = grad_conv.sum(axis=1)
        grads[f"{name}.weight"] = np.stack(
            [grad_conv @ x[:, window].T for window in windows], axis=2
        )
        grad = np.zeros_like(x)
        for k, window in enumerate(windows):
            grad[:, window] += weight[:, :, k].T.copy() @ grad_conv
    return grads


def read_json(text: str, expected_type: type):
    """Parse strict JSON, returning None if it is malformed or not of the expected type."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, expected_type) else None


def as_text(value) -> str | None:
    return (
        value
        if value is None or isinstance(value, str)
        else json.dumps(value, separators=(",", ":"))
    )


def as_id(value, pattern: str = "[0-9]+") -> int | None:
    return (
        int(value)
        if re.fullmatch(pattern, str(value)) and abs(int(value)) < 2**63
        else None
    )


def as_timestamp(value) -> datetime | None:
    try:
        return datetime.fromisoformat(value) if value.endswith("Z") else None
    except (AttributeError, ValueError):
        return None


def split_nonblank_lines(content: str) -> list[str]:
    return [line for line in re.split(r"\r?\n", content) if line.strip(" \t")]


def parse_csv_records(content: str) -> list[list[str]]:
    return [record for record in csv.reader(io.StringIO(content, newline="")) if record]


class World:
    """A directory of Parquet tables and the expected results derived from them."""

    def __init__(self, folder: Path):
        self.folder = str(folder)

    def table(self, name: str) -> list[Row]:
        return [
            Row(**row)
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]

    @cached_property
    def lexicon(self) -> Row:
        rows = self.table("lexicon")
        return Row(
            lemmas={row.word: row.lemma for row in rows if row.lemma is not None},
            lemma_stops={row.word for row in rows if row.lemma_stop},
            vector_stops={row.word for row in rows if row.vector_stop},
            vectors={
                row.word: np.array(row.word_vector) for row in rows if row.word_vector
            },
            encoder={
                row.word: np.array(row.encoder_vector)
                for row in rows
                if row.encoder_vector
            },
        )

    @cached_property
    def topics(self) -> list[str]:
        return [
            row.topic
            for row in sorted(self.table("topics"), key=lambda row: row.topic_idx)
        ]

    @cached_property
    def tensors(self) -> dict[str, np.ndarray]:
        return {
            row.tensor: np.reshape(row.weights, row.shape)
            for row in self.table("model_weights")
        }

    def lemmas(self, text: str) -> list[str]:
        tokens = [
            token.lower()
            for token in TOKEN.findall(text)
            if len(token) >= 3
            and token not in self.lexicon.lemma_stops
            and token not in string.punctuation
        ]
        return [self.lexicon.lemmas.get(token, token) for token in tokens]

    def post_lemmas(self, text: str) -> list[str]:
        return self.lemmas(re.sub("[^a-zA-Z ]", "", LINK.sub("", text)))

    def content_tokens(self, text: str) -> list[str]:
        tokens = TOKEN.findall(text.lower())
        filtered = " ".join(
            token
            for token in tokens
            if len(token) >= 3 and token not in self.lexicon.vector_stops
        )
        return TOKEN.findall(
            filtered.translate(str.maketrans("", "", string.punctuation))
        )

    def mean_vector(self, tokens: list[str]) -> tuple[int, int, np.ndarray]:
        """Return the token count, in-vocabulary count and mean embedding. Unknown tokens count as zero vectors."""
        vectors = [
            self.lexicon.vectors[token]
            for token in tokens
            if token in self.lexicon.vectors
        ]
        return (
            len(tokens),
            len(vectors),
            sum(vectors, np.zeros(300)) / max(len(tokens), 1),
        )

    def encode(self, text: str) -> tuple[int, np.ndarray]:
        """Return the in-vocabulary token count and the L2-normalized sentence embedding."""
        vectors = [
            self.lexicon.encoder[token]
            for token in TOKEN.findall(text.lower())
            if token in self.lexicon.encoder
        ]
        total = sum(vectors, np.zeros(384))
        return len(vectors), total / (np.linalg.norm(total) or 1)

    def name_vectors(self, names: list[str]) -> np.ndarray:
        return np.array([self.encode(name)[1] for name in names])

    @cached_property
    def _topic_vectors(self) -> np.ndarray:
        return self.name_vectors(self.topics)

    def scores(self, text: str) -> np.ndarray:
        return self._topic_vectors @ self.encode(text)[1]

    def weak_topic(self, text: str) -> str:
        return self.topics[best(self.scores(text))]

    def predict(self, text: str) -> int:
        return int(
            forward(self.tensors, self.mean_vector(self.content_tokens(text))[2])[
                0
            ].argmax()
        )

    @cached_property
    def articles(self) -> list[Row]:
        """Articles in corpus order, with their lemmas, cluster and weak label."""
        articles = []
        for source, columns in TEXT_COLUMNS.items():
            for record in sorted(
                self.table(source), key=lambda record: record.record_id
            ):
                text = first_non_null(*(getattr(record, column) for column in columns))
                if text is not None:
                    articles.append(
                        Row(
                            source=source,
                            key=(source, record.record_id),
                            text=text,
                            record=record,
                        )
                    )
        for article in articles:
            article.lemmas = self.lemmas(article.text)
            article.point = self.mean_vector(article.lemmas)[2]
            article.cluster, article.distance = nearest_center(
                article.point, self.tensors["kmeans.centers"]
            )
            article.scores = self.scores(article.text)
            article.topic_idx = best(article.scores)
            article.topic, article.score = (
                self.topics[article.topic_idx],
                article.scores[article.topic_idx],
            )
        return articles

    @cached_property
    def predicted_topics(self) -> dict[tuple, str]:
        return {
            article.key: self.topics[self.predict(article.text)]
            for article in self.articles
        }

    @cached_property
    def accounts(self) -> dict[int, Row]:
        """Accounts deduplicated by id, keeping the entry with the lowest ``list_pos``."""
        return {
            row.account_id: row
            for row in sorted(self.table("accounts"), key=lambda row: -row.list_pos)
        }

    @cached_property
    def posts(self) -> list[Row]:
        return list({post.post_id: post for post in self.table("posts")}.values())

    @cached_property
    def followed(self) -> list[Row]:
        """Posts from followed accounts that have non-null text, with their topic and cluster."""
        followed_posts = [
            post
            for post in self.posts
            if post.text is not None and post.account_id in self.accounts
        ]
        for post in followed_posts:
            post.topic_idx = self.predict(LINK.sub("", post.text))
            post.topic = self.topics[post.topic_idx]
            post.cluster, _ = nearest_center(
                self.mean_vector(self.post_lemmas(post.text))[2],
                self.tensors["kmeans.centers"],
            )
        return followed_posts

    @cached_property
    def dated(self) -> list[Row]:
        return [post for post in self.followed if post.created_at]

    def snapshot(self, posts: list[Row] | None = None) -> list[Row]:
        """Return the ten latest posts for each account, with accounts ordered by ``list_pos``."""
        feeds = group_by(
            self.dated if posts is None else posts,
            lambda post: self.accounts[post.account_id].list_pos,
        )
        return [
            Row(**vars(post), list_pos=list_pos, rank=rank)
            for list_pos, feed in sorted(feeds.items())
            for rank, post in enumerate(
                sorted(feed, key=lambda post: (post.created_at, post.post_id))[:-11:-1],
                1,
            )
        ]

    def top_topics(self, topics: Iterable[str], n: int = 5) -> list[tuple]:
        return [
            (rank, *pair)
            for rank, pair in enumerate(Counter(topics).most_common(n), start=1)
        ]

    def histogram(self, posts: Iterable[Row]) -> list[tuple]:
        return [
            (name, n, rank)
            for rank, name, n in top_n_by_count(
                Counter(CLUSTER_NAMES[post.cluster] for post in posts)
            )
        ]

    @cached_property
    def parsed_examples(self) -> list[Row]:
        rows = self.table("training_rows")
        for row in rows:
            values = re.findall(r"[^\s,\[\]]+", row.article_embedding or "", re.ASCII)
            is_parseable = all(
                DECIMAL.fullmatch(value) and abs(float(value)) < 3.4028235e38
                for value in values
            )
            row.features = (
                np.array(values, np.float32)
                if is_parseable and len(values) == 300
                else None
            )
            row.label = (
                self.topics.index(row.topic) if row.topic in self.topics else None
            )
            row.status = (
                "bad_vector"
                if row.features is None
                else "unknown_topic" if row.label is None else "ok"
            )
            if row.features is not None:
                row.logits = forward(self.tensors, row.features)[0]
                row.predicted = self.topics[row.logits.argmax()]
        return rows

    @cached_property
    def examples(self) -> list[Row]:
        return [row for row in self.parsed_examples if row.status == "ok"]

    def files(self, pattern: str) -> list[Row]:
        return [
            file
            for file in self.table("landed_files")
            if re.fullmatch(pattern, file.path)
        ]

    def json_lines(self, pattern: str) -> list[Row]:
        """Return ``path``, ``line`` and the parsed ``record`` (None unless a JSON object) for each nonblank line."""
        return [
            Row(path=file.path, line=line, record=read_json(line, dict))
            for file in self.files(pattern)
            for line in split_nonblank_lines(file.content)
        ]

    @cached_property
    def story_articles(self) -> list[tuple[str, str]]:
        stories = [line for line in self.json_lines("web_stories/.*") if line.record]
        texts = [
            (
                line.path,
                first_non_null(line.record.get("summary"), line.record.get("title")),
            )
            for line in stories
        ]
        return [(path, as_text(text)) for path, text in texts if text is not None]

    @cached_property
    def headlines(self) -> list[tuple]:
        """Headlines from the CSV sources as (source, path, published, headline) tuples."""
        rows = []
        for source, (column,) in list(TEXT_COLUMNS.items())[1:]:
            for file in self.files(f"{source}/.*"):
                header, *records = parse_csv_records(file.content) or [[]]
                for record in records:
                    fields = dict(zip(map(str.lower, header), record))
                    rows.append(
                        (
                            source,
                            file.path,
                            fields.get("published") or None,
                            fields.get(column) or None,
                        )
                    )
        return rows

    @cached_property
    def polled(self) -> list[Row]:
        posts = [
            Row(
                path=line.path,
                post_id=as_id(post.get("id")),
                account_id=as_id(line.record.get("account_id"), "-?[0-9]+"),
                created_at=as_timestamp(post.get("created_at")),
                fetched_at=as_timestamp(line.record.get("fetched_at")),
                text=as_text(post.get("text")),
            )
            for line in self.json_lines("posts/.*")
            if line.record and isinstance(line.record.get("data"), list)
            for post in line.record["data"]
            if isinstance(post, dict)
        ]
        return [
            post
            for post in posts
            if None not in (post.post_id, post.account_id, post.fetched_at)
        ]

    def latest_polled(self) -> list[tuple]:
        """Return each post's latest version as (post_id, account_id, created_at, fetched_at, text, fetch count)."""
        rows = []
        for versions in group_by(self.polled, lambda post: post.post_id).values():
            post = max(
                versions,
                key=lambda row: nulls_first_key(
                    row.fetched_at, row.text, row.created_at, row.account_id
                ),
            )
            rows.append(
                (
                    post.post_id,
                    post.account_id,
                    post.created_at,
                    post.fetched_at,
                    post.text,
                    len(versions),
                )
            )
        return rows
