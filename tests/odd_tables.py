"""Small test tables of edge-case rows. All text is synthetic, and some is deliberately malformed."""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_LONG = pa.int64()
_INT = pa.int32()
_TIME = pa.timestamp("us")
_FLAG = pa.bool_()

SCHEMAS = {
    "articles": {
        "article_id": _TEXT,
        "feed": _TEXT,
        "published_at": _TIME,
        "body": _TEXT,
    },
    "article_changes": {
        "change_id": _LONG,
        "article_id": _TEXT,
        "op": _TEXT,
        "changed_at": _TIME,
        "received_at": _TIME,
        "body": _TEXT,
    },
    "submissions": {
        "submission_id": _TEXT,
        "batch_id": _LONG,
        "feed": _TEXT,
        "written_at": _TIME,
        "received_at": _TIME,
        "body": _TEXT,
    },
    "corpus_lines": {"corpus": _TEXT, "line": _TEXT},
    "delimited_lines": {"sep": _TEXT, "line": _TEXT},
    "documents": {"doc_id": _LONG, "text": _TEXT},
    "shingled_records": {
        "record_id": _TEXT,
        "n_words": _INT,
        "shingles": pa.list_(_INT),
    },
    "signature_records": {"record_id": _TEXT, "signature": pa.list_(_INT)},
    "pair_requests": {
        "request_id": _LONG,
        "store": _TEXT,
        "id_a": _TEXT,
        "id_b": _TEXT,
    },
    "pair_reviews": {
        "review_id": _LONG,
        "id_a": _TEXT,
        "id_b": _TEXT,
        "is_copy": _FLAG,
    },
    "hash_coefficients": {"hash_id": _LONG, "coef_a": _LONG, "coef_b": _LONG},
    "run_settings": {
        "run_id": _LONG,
        "corpus": _TEXT,
        "sep": _TEXT,
        "threshold": pa.float64(),
        "shingle_size": _INT,
        "hash_count": _INT,
        "band_size": _INT,
        "do_jaccard": _FLAG,
        "do_all_minhash": _FLAG,
    },
}

# Just before the spring-forward DST transition in the test time zone.
START_TIME = datetime(2024, 3, 10, 1, 30)

_EDGE_CASE_IDS = [
    "a7",
    "A7",
    "a07",
    "a7+1",
    "éa7",
    "a,7",
    "\N{GRINNING FACE}7",
    "\N{FULLWIDTH TILDE}7",
]
_CORPORA = ["news", "007", "_a+b c%", "é=ü"]
_FEEDS = ["wire", "wire", "post", "blog", "", None]


def write_tables(output_dir, tables):
    """Write every table to `output_dir` as Parquet. Tables missing from `tables` are written empty."""
    for name, fields in SCHEMAS.items():
        rows = [dict(zip(fields, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(fields)),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed=1):
    """Generate rows for every table, deterministically for a given seed."""
    rng = random.Random(seed)
    clusters = _generate_text_clusters(rng)
    texts = [
        (cluster_id, text)
        for cluster_id, members in enumerate(clusters)
        for text in members
    ]
    rng.shuffle(texts)
    ids = _EDGE_CASE_IDS + [f"a{i}" for i in range(8, len(texts))]
    bodies = {key: text for key, (_, text) in zip(ids, texts)}
    shingled_rows = _generate_shingled_records(rng)
    signature_rows = _generate_signature_records(rng)
    ids_by_store = {
        "articles": ids,
        "shingled_records": [row[0] for row in shingled_rows],
        None: ids,
    }
    ids_by_store["signature_records"] = [row[0] for row in signature_rows]
    boundary_values = [-(2**63), 2**63 - 1, 0, -1, 4294967311, rng.getrandbits(62)]
    return {
        "articles": [
            (
                key,
                rng.choice(_FEEDS),
                _maybe_null(rng, _random_timestamp(rng, 40)),
                body,
            )
            for key, body in bodies.items()
        ],
        "article_changes": _generate_changes(rng, bodies),
        "submissions": _generate_submissions(
            rng, list(bodies.values()), clusters[0][0]
        ),
        "corpus_lines": _generate_corpus_lines(rng, bodies),
        "delimited_lines": _generate_delimited_lines(rng),
        "documents": list(enumerate(bodies.values(), -2)),
        "shingled_records": shingled_rows + shingled_rows[:3],
        "signature_records": signature_rows + signature_rows[:3],
        "pair_requests": _generate_requests(rng, ids_by_store),
        "pair_reviews": _generate_reviews(
            rng, {key: cluster_id for key, (cluster_id, _) in zip(ids, texts)}
        ),
        "hash_coefficients": [
            (50 - 7 * i, a, rng.choice(boundary_values))
            for i, a in enumerate(boundary_values * 2)
        ],
        "run_settings": [
            (1, "news", " ", 0.55, 2, 20, 3, True, True),
            (2, "news", " ", 0.55, 2, 20, 3, True, True),
            (3, "007", " ", 0.0, 3, 8, 40, True, True),
            (4, "_a+b c%", "w1", 0.3, 1, 16, 2, False, False),
            (5, "é=ü", " ", 1.5, 3, 10, 2, True, True),
            (6, "unknown", " ", 0.8, 3, 10, 2, False, False),
            (7, "news", "", 0.8, 3, 10, 2, False, False),
            (8, "news", " ", float("nan"), 3, 10, 2, False, False),
            (9, "news", " ", 0.8, 0, 10, 2, False, False),
            (10, "news", " ", 0.8, 3, 10, 2, None, False),
            (11, None, " ", 0.8, 3, 10, 2, False, False),
        ],
    }


def _random_words(rng, count):
    return [f"w{rng.randrange(3000)}" for _ in range(count)]


def _mutate_values(rng, values, count, value_factory):
    values = list(values)
    for position in rng.sample(range(len(values)), min(count, len(values))):
        values[position] = value_factory()
    return values


def _mutate_text(rng, text, count):
    return text and " ".join(
        _mutate_values(rng, text.split(" "), count, lambda: _random_words(rng, 1)[0])
    )


def _maybe_null(rng, value):
    return None if rng.random() < 0.08 else value


def _random_timestamp(rng, half_hours):
    return START_TIME + timedelta(
        minutes=30 * rng.randrange(half_hours), microseconds=rng.choice([0, 0, 600_000])
    )


def _generate_text_clusters(rng):
    """Generate text clusters: bulk duplicates, a sliding-window chain, edits, excerpts, boilerplate and edge cases."""
    repeated_text = " ".join(_random_words(rng, 40))
    chain_words = _random_words(rng, 100)
    boilerplate = _random_words(rng, 14)
    numbered_variants = [f"{repeated_text} no{i % 11}" for i in range(15)]
    clusters = [
        [repeated_text] * 9
        + numbered_variants
        + [_mutate_text(rng, repeated_text, 1) for _ in range(5)],
        [
            " ".join(chain_words[start : start + 32])
            for start in [*range(0, 60, 3), 30, 30]
        ],
    ]
    for _ in range(6):
        base = _random_words(rng, 50)
        text = " ".join(base)
        variants = [
            text.upper(),
            " ".join(base[5:25]),
            " ".join(reversed(base)),
            "  " + text.replace(" ", "  ") + " ",
        ]
        clusters.append(
            [
                text,
                *variants,
                *(_mutate_text(rng, text, count) for count in (1, 1, 2, 3, 5)),
            ]
        )
    clusters += [
        [" ".join(_random_words(rng, count) + boilerplate)]
        for count in (1, 2, 4, 6, 8, 8, 12, 20)
    ]
    edge_cases = [
        None,
        "",
        "   ",
        "one",
        "two words",
        "two words",
        "just three words",
        "la la la la la",
        "la la la",
    ]
    edge_cases += ["a;b c d", "a b;c d", "x y plumless", "x y buckeroo"]
    edge_cases += ["tab\there and\nline\rfeed no\N{NO-BREAK SPACE}break"]
    edge_cases += ['caf\N{LATIN SMALL LETTER E WITH ACUTE} \N{GRINNING FACE} 字 "q"']
    edge_cases += ["cafe\N{COMBINING ACUTE ACCENT} x 字"]
    return clusters + [[text] for text in edge_cases]


def _generate_changes(rng, bodies):
    target_ids = [*bodies, *["a8"] * 40, *["0new", "zz", "gone"] * 5]
    rows = []
    for change_id in rng.sample(range(1000), 70):
        key = rng.choice(target_ids)
        op = rng.choice(["put"] * 5 + ["delete", "delete", "touch"])
        body = _mutate_text(
            rng,
            rng.choice([bodies.get(key), rng.choice(list(bodies.values()))]),
            rng.randrange(2),
        )
        rows.append(
            (
                change_id,
                key,
                op,
                _random_timestamp(rng, 6),
                _random_timestamp(rng, 200),
                body if op == "put" else None,
            )
        )
    return rows + rows[:6]


def _generate_submissions(rng, bodies, repeated_text):
    day, rows = timedelta(days=1), []
    delays = [timedelta(minutes=5)] * 6 + [
        day,
        -day,
        day + timedelta(microseconds=1),
        -2 * day,
        9 * day,
    ]
    for i in range(70):
        written_at = _random_timestamp(rng, 200)
        body = _mutate_text(rng, rng.choice(bodies), rng.choice([0, 0, 1, 4]))
        metadata = (
            _maybe_null(rng, i % 9),
            rng.choice(_FEEDS),
            _maybe_null(rng, written_at),
        )
        rows.append((f"a{i}", *metadata, written_at + rng.choice(delays), body))
    burst_times = [
        START_TIME + timedelta(minutes=minutes) for minutes in range(30, 90, 8)
    ]
    for i, written_at in enumerate(
        [*burst_times, burst_times[0] + day, burst_times[0] - day]
    ):
        rows.append(
            (
                f"s{i}",
                20,
                "wire",
                written_at,
                written_at + delays[i % 8 + 3],
                repeated_text,
            )
        )
    return rows + rows[::9]


def _generate_corpus_lines(rng, bodies):
    texts = {
        key: (body or "").replace("\n", " ").replace("\r", " ")
        for key, body in bodies.items()
    }
    lines = [f"{key} {text}" for key, text in texts.items()]
    lines += [
        f"{rng.choice(['', ' '])}{key} {rng.choice(list(texts.values()))}"
        for key in _EDGE_CASE_IDS + ["a9"] * 8
    ]
    lines += [
        "",
        "",
        " ",
        "lonely",
        "id\tand\ttabs\tonly",
        *(f"\N{BYTE ORDER MARK}{line}" for line in lines[:2]),
    ]
    rows = [(rng.choice(_CORPORA + ["news"]), line) for line in lines + lines[:10]]
    return rows + rows[-20:]


def _generate_delimited_lines(rng):
    topics = [[" ".join(_random_words(rng, 2)) for _ in range(10)] for _ in range(4)]
    rows = [("", "k0,a,b"), (",", ",,,"), (",", ""), ("|", "k99")]
    rows += [(":", "k98::a:::b"), ("::", "k98::a:::b"), (",", "k97,a,b")]
    for i in range(45):
        sep = rng.choice(["\t", ",", "|", ".", "::", "\\", "/", "+", "%"])
        keywords = rng.sample(rng.choice(topics), rng.choice([8, 9, 10]))
        rows.append((sep, sep.join([f"k{i % 38}", "", *keywords, ""])))
    return rows


def _generate_shingled_records(rng):
    def random_int32():
        return rng.randrange(-(2**31), 2**31)

    shingle_sets = [
        None,
        [],
        [None],
        [None],
        [7],
        [7, 7, None],
        [-(2**31), 2**31 - 1, 0],
        [1, 2, 3, 4],
        [5, 4, 3, 2, 1],
    ]
    for size in (3, 10, 20, 60):
        base = [7, *(random_int32() for _ in range(size))]
        shingle_sets += [
            _mutate_values(rng, base, count, random_int32)
            for count in (0, 0, 1, 1, 2, 3, 6, 12)
        ]
    return [
        (key, 5, shingles)
        for key, shingles in zip(
            [f"r{i}" for i in range(len(shingle_sets) - 8)] + _EDGE_CASE_IDS,
            shingle_sets,
        )
    ]


def _generate_signature_records(rng):
    def random_int32():
        return rng.randrange(-(2**31), 2**31)

    hashes = [random_int32() for _ in range(200)]
    base = hashes[:100]
    one_mismatch_per_band = [
        random_int32() if position % 4 == 0 else value
        for position, value in enumerate(base)
    ]
    signatures = [
        None,
        [],
        [None, *base[1:]],
        hashes,
        hashes[:20],
        hashes[:22],
        base[1:] + base[:1],
        one_mismatch_per_band,
    ]
    signatures += [base] * 27 + [
        _mutate_values(rng, base, count, random_int32)
        for count in (1, 5, 15, 29, 30, 30, 31, 60, 100)
    ]
    return [(f"g{i}", signature) for i, signature in enumerate(signatures)]


def _generate_requests(rng, ids_by_store):
    rows = []
    for request_id in range(240):
        store = rng.choice(list(ids_by_store))
        ids = [
            *ids_by_store[store],
            *ids_by_store[store][:8],
            None,
            None,
            "nobody",
            "nobody",
        ]
        id_a = ids_by_store[store][9] if request_id % 3 == 0 else rng.choice(ids)
        rows.append(
            (request_id, store, id_a, id_a if request_id % 17 == 0 else rng.choice(ids))
        )
    return rows


def _generate_reviews(rng, cluster_by_id):
    rows = []
    for review_id in range(-5, 400):
        id_a = rng.choice(list(cluster_by_id))
        same_cluster_ids = [
            key for key in cluster_by_id if cluster_by_id[key] == cluster_by_id[id_a]
        ]
        id_b = rng.choice(
            same_cluster_ids if review_id % 3 == 0 else [*cluster_by_id, "nobody"]
        )
        rows.append(
            (
                review_id,
                id_a,
                id_b,
                _maybe_null(rng, (id_b in same_cluster_ids) != (rng.random() < 0.03)),
            )
        )
    return rows
