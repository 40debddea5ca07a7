"""Expected results for every query with a fixed result, computed by brute force from a directory of tables.

Each public method of ``ExpectedResults`` is named after its query and returns the rows as tuples.
"""

import re
from collections import Counter
from datetime import timedelta
from functools import cached_property, reduce
from itertools import combinations, groupby, product
from statistics import fmean, median_low
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.brute_force import (
    Pair,
    affine_hash,
    all_pairs,
    bands,
    build_comparison_rows,
    find_components,
    crc,
    split_into_chunks,
    shortest_distances,
    equal_positions,
    group_by_key,
    parse_line_records,
    shingle_lines,
    join_with_commas,
    build_adjacency,
    printed,
    format_report_lines,
    word_ngrams,
    shingles,
    signature,
    to_signed,
    shingle_texts,
    words,
)

DAY = timedelta(days=1)
SECOND = timedelta(seconds=1)


class Tables:
    """A directory's tables loaded as Python objects, plus derived views shared by several queries."""

    def __init__(self, folder):
        self.folder = folder

    def rows(self, name):
        return [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]

    @cached_property
    def articles(self):
        return {row.article_id: row for row in self.rows("articles")}

    @cached_property
    def bodies(self):
        return {key: row.body for key, row in self.articles.items()}

    @cached_property
    def sets(self):
        return shingle_texts(self.bodies)

    @cached_property
    def pairs(self):
        return list(all_pairs(self.sets))

    @cached_property
    def submissions(self):
        return {row.submission_id: row for row in self.rows("submissions")}

    @cached_property
    def submission_sets(self):
        return shingle_texts({key: row.body for key, row in self.submissions.items()})

    @cached_property
    def archive_pairs(self):
        return list(all_pairs(self.submission_sets, self.sets))

    @cached_property
    def last_changes(self):
        changes = sorted(
            self.rows("article_changes"),
            key=lambda row: (row.changed_at, row.change_id),
        )
        return {row.article_id: row for row in changes if row.op in ("put", "delete")}

    @cached_property
    def changed_sets(self):
        updates = {
            key: row.body if row.op == "put" else None
            for key, row in self.last_changes.items()
        }
        return shingle_texts(self.bodies | updates)

    @cached_property
    def sent_sets(self):
        return {
            row.record_id: frozenset(row.shingles or ()) - {None}
            for row in self.rows("shingled_records")
        }

    @cached_property
    def usable_sets(self):
        return {
            key: shingle_set
            for key, shingle_set in self.sent_sets.items()
            if shingle_set
        }

    @cached_property
    def whole_signatures(self):
        rows = self.rows("signature_records")
        return {
            row.record_id: tuple(row.signature)
            for row in rows
            if row.signature and None not in row.signature
        }

    @cached_property
    def reviews(self):
        """A (review, pair) tuple for each labelled review whose articles both have shingles."""
        return [
            (row, Pair(row.id_a, row.id_b, self.sets[row.id_a], self.sets[row.id_b]))
            for row in self.rows("pair_reviews")
            if row.is_copy is not None
            and row.id_a in self.sets
            and row.id_b in self.sets
        ]

    def lines(self, corpus=None):
        return [
            (row.line, " ")
            for row in self.rows("corpus_lines")
            if corpus in (None, row.corpus)
        ]

    def requests(self, store):
        return [
            (row.request_id, row.id_a, row.id_b)
            for row in self.rows("pair_requests")
            if row.store == store
        ]

    def near(self, threshold):
        return build_adjacency(
            (pair.a, pair.b, pair.jaccard)
            for pair in self.pairs
            if pair.jaccard >= threshold
        )

    def shingle_uses(self):
        occurrences = [
            (key, ngram)
            for key, body in self.bodies.items()
            for ngram in word_ngrams(words(body), 3)
        ]
        return group_by_key(
            (crc(";".join(ngram)), (key, ngram)) for key, ngram in occurrences
        )

    def when(self, key):
        return self.articles[key].published_at, key

    def earlier(self, key, candidates):
        return [
            other
            for other in candidates
            if self.articles[other].published_at and self.when(other) < self.when(key)
        ]

    def corpus_report(self, size=3, lines=None, **settings):
        rows = build_comparison_rows(
            shingle_lines(self.lines() if lines is None else lines, size), **settings
        )
        return [(a, b, *map(printed, scores)) for a, b, *scores in rows]


class ExpectedResults(Tables):
    def similarity_report(self):
        return self.corpus_report()

    def lsh_only_report(self):
        return self.corpus_report(exact=False, estimated=False)

    def estimate_report(self):
        return self.corpus_report(threshold=0.9, exact=False)

    def wide_band_report(self):
        return self.corpus_report(band_size=5, exact=False)

    def word_set_report(self):
        return self.corpus_report(size=1)

    def long_signature_report(self):
        return self.corpus_report(threshold=0.7, count=200, band_size=10)

    def loose_match_report(self):
        return self.corpus_report(size=2, threshold=0.15, count=20, band_size=3)

    def pattern_separator_report(self):
        tokenized = [(line, re.findall("[^ \t]+", line)) for line, _ in self.lines()]
        lines_by_id = group_by_key(
            (tokens[0], (line, " ".join(tokens)))
            for line, tokens in tokenized
            if len(tokens) > 3
        )
        return self.corpus_report(
            lines=[(min(lines)[1], " ") for lines in lines_by_id.values()]
        )

    def similar_variants(self):
        sets = shingle_lines(self.lines())
        ids_by_set = group_by_key(
            (shingle_set, key) for key, shingle_set in sets.items()
        )
        pair_counts = Counter()
        for a, b, *scores in build_comparison_rows(sets):
            (first, n_first), (second, n_second) = sorted(
                (min(ids_by_set[sets[k]]), len(ids_by_set[sets[k]])) for k in (a, b)
            )
            pair_counts[(first, second, n_first, n_second), tuple(scores)] += 1
        return [
            (*variant_pair, count, *scores)
            for (variant_pair, scores), count in pair_counts.items()
        ]

    def delimited_records_report(self):
        return self.corpus_report(
            size=1, lines=[(row.line, row.sep) for row in self.rows("delimited_lines")]
        )

    def similar_documents_table(self):
        return build_comparison_rows(
            shingle_texts({str(row.doc_id): row.text for row in self.rows("documents")})
        )

    def report_text(self):
        return list(
            enumerate(
                format_report_lines(build_comparison_rows(self.usable_sets, 0.5)), 1
            )
        )

    def configured_runs(self):
        rows = []
        for run in self.rows("run_settings"):
            if any(value is None or value != value for value in vars(run).values()):
                continue
            if run.sep and min(run.shingle_size, run.hash_count, run.band_size) >= 1:
                sets = shingle_lines(
                    [(line, run.sep) for line, _ in self.lines(run.corpus)],
                    run.shingle_size,
                )
                settings = (
                    run.threshold,
                    run.hash_count,
                    run.band_size,
                    run.do_jaccard,
                    run.do_all_minhash,
                )
                rows += [
                    (run.run_id, *row) for row in build_comparison_rows(sets, *settings)
                ]
        return rows

    def resumable_similarity_run(self):
        return [
            (p.a, p.b, p.buckets(), p.estimate())
            for p in all_pairs(shingle_lines(self.lines()))
            if p.is_banded_match
        ]

    def pairs_within_corpus(self):
        return [
            (corpus, p.a, p.b, p.estimate())
            for corpus in {row.corpus for row in self.rows("corpus_lines")}
            for p in all_pairs(shingle_lines(self.lines(corpus)))
            if p.is_banded_match
        ]

    def scan_corpus_files(self):
        return [(row.corpus, row.line) for row in self.rows("corpus_lines")]

    def parse_records(self):
        tokenized = [
            (row.corpus, words(row.line))
            for row in self.rows("corpus_lines")
            if " " in row.line
        ]
        return [
            (corpus, tokens[0], len(tokens) - 1, " ".join(tokens[1:]))
            for corpus, tokens in tokenized
            if tokens
        ]

    def tokenize_on_white_space(self):
        tokenized = {
            key: re.findall("[^ \t\n\v\f\r]+", body or "")
            for key, body in self.bodies.items()
        }
        return [
            (key, len(tokens), " ".join(tokens)) for key, tokens in tokenized.items()
        ]

    def validate_corpus_lines(self):
        lines_by_id = group_by_key(
            (words(line)[0], line) for line, _ in self.lines() if len(words(line)) > 3
        )

        def classify_line(line):
            if " " not in line:
                return "no_separator"
            if len(words(line)) <= 3:
                return "too_short" if words(line) else "no_id"
            return (
                "accepted" if line == min(lines_by_id[words(line)[0]]) else "id_taken"
            )

        groups = group_by_key(
            ((row.corpus, classify_line(row.line)), row.line)
            for row in self.rows("corpus_lines")
        )
        return [(*key, len(lines), len(set(lines))) for key, lines in groups.items()]

    def comparable_documents(self):
        word_counts = [
            (str(row.doc_id), len(words(row.text))) for row in self.rows("documents")
        ]
        return [row for row in word_counts if row[1] >= 3]

    def shingle_articles(self):
        sets = {key: sorted(self.sets.get(key, ())) for key in self.bodies}
        return [
            (key, len(words(body)), len(sets[key]), join_with_commas(sets[key]) or None)
            for key, body in self.bodies.items()
        ]

    def minhash_signatures(self):
        return [
            (key, *entry)
            for key, shingle_set in self.usable_sets.items()
            for entry in enumerate(signature(shingle_set))
        ]

    def signatures_from_coefficients(self):
        return [
            (
                key,
                row.hash_id,
                min(affine_hash(row.coef_a, row.coef_b, x) for x in shingle_set),
            )
            for row in self.rows("hash_coefficients")
            for key, shingle_set in self.usable_sets.items()
        ]

    def signatures_custom_hashes(self):
        return [
            (key, position, min(to_signed(factor * x, 32) for x in shingle_set))
            for key, shingle_set in self.usable_sets.items()
            for position, factor in enumerate((1, -1, 2, 3, 5))
        ]

    def score_pairs_jaccard(self):
        def score_pair(a, b):
            if a not in self.sent_sets or b not in self.sent_sets:
                return "unknown_id", None, None, None
            pair = Pair(a, b, self.sent_sets[a], self.sent_sets[b])
            if not pair.set_a or not pair.set_b:
                return "no_shingles", None, None, None
            return "ok", pair.shared, pair.union, pair.jaccard

        return [
            (request_id, a, b, *score_pair(a, b))
            for request_id, a, b in self.requests("shingled_records")
        ]

    def score_pairs_estimate(self):
        known_ids = {row.record_id for row in self.rows("signature_records")}
        signatures = self.whole_signatures

        def score_pair(a, b):
            if a not in signatures or b not in signatures:
                return (
                    "bad_signature" if {a, b} <= known_ids else "unknown_id",
                    None,
                    None,
                )
            n_equal = equal_positions(signatures[a], signatures[b])
            return "ok", n_equal, n_equal / len(signatures[a])

        return [
            (request_id, a, b, *score_pair(a, b))
            for request_id, a, b in self.requests("signature_records")
        ]

    def verify_candidate_pairs(self):
        return [
            (*row[:3], row[5])
            for row in self.score_pairs_estimate()
            if (row[5] or 0) >= 0.7
        ]

    def jaccard_join(self):
        return [
            (p.a, p.b, p.shared, p.union, p.jaccard)
            for p in all_pairs(self.usable_sets)
            if p.jaccard >= 0.8
        ]

    def estimate_join(self):
        signatures = {
            key: values
            for key, values in self.whole_signatures.items()
            if len(values) == 100
        }
        scored = [
            (a, b, equal_positions(signatures[a], signatures[b]) / 100)
            for a, b in combinations(sorted(signatures), 2)
        ]
        return [row for row in scored if row[2] >= 0.7]

    def lsh_matches(self):
        candidates = {row[:2] for row in self.lsh_candidates()}
        return [row for row in self.estimate_join() if row[:2] in candidates]

    def stored_signature_comparison(self):
        lsh_rows = set(self.lsh_matches())
        return [
            (*row, row[2] if row in lsh_rows else None) for row in self.estimate_join()
        ]

    def lsh_bands(self):
        return [
            (key, *band)
            for key, values in self.whole_signatures.items()
            for band in enumerate(bands(values))
        ]

    def lsh_buckets(self):
        buckets = group_by_key((row[1:], row[0]) for row in sorted(self.lsh_bands()))
        return [(*bucket, len(ids), ",".join(ids)) for bucket, ids in buckets.items()]

    def lsh_bucket_pages(self):
        buckets = group_by_key((row[1:], row[0]) for row in sorted(self.lsh_bands()))
        return [
            (*bucket, i, ",".join(page))
            for bucket, ids in buckets.items()
            for i, page in enumerate(split_into_chunks(ids, 25))
        ]

    def lsh_candidates(self):
        band_hashes = {
            key: bands(values) for key, values in self.whole_signatures.items()
        }
        match_counts = [
            (a, b, equal_positions(band_hashes[a], band_hashes[b]))
            for a, b in combinations(sorted(band_hashes), 2)
        ]
        return [row for row in match_counts if row[2]]

    def lsh_custom_band_hash(self):
        buckets = group_by_key(
            (
                (
                    j,
                    reduce(lambda acc, value: to_signed(31 * acc + value, 32), band, j),
                ),
                key,
            )
            for key, values in self.whole_signatures.items()
            for j, band in enumerate(split_into_chunks(values, 3))
        )
        return [
            (*bucket, len(ids), min(ids), max(ids))
            for bucket, ids in buckets.items()
            if len(ids) > 1
        ]

    def lsh_custom_hash_matches(self):
        def hash_band(j, band):
            return reduce(
                lambda acc, value: to_signed(31 * acc + value, 32),
                band[: j % 4] + band[j % 4 + 1 :],
                j,
            )

        signatures = {
            key: values
            for key, values in self.whole_signatures.items()
            if len(values) == 100
        }
        band_hashes = {
            key: [hash_band(*band) for band in enumerate(split_into_chunks(values, 4))]
            for key, values in signatures.items()
        }
        match_counts = [
            (
                a,
                b,
                equal_positions(band_hashes[a], band_hashes[b]),
                equal_positions(signatures[a], signatures[b]),
            )
            for a, b in combinations(sorted(signatures), 2)
        ]
        return [
            (a, b, n_bands, n_equal / 100, n_equal >= 70)
            for a, b, n_bands, n_equal in match_counts
            if n_bands
        ]

    def patchwork_sources(self):
        for key, shingle_set in self.submission_sets.items():
            uncovered = shingle_set
            for rank in range(1, len(self.sets) + 1):
                source = min(
                    self.sets,
                    key=lambda other: (-len(self.sets[other] & uncovered), other),
                )
                newly_covered, uncovered = (
                    uncovered & self.sets[source],
                    uncovered - self.sets[source],
                )
                if 100 * len(newly_covered) < 15 * len(shingle_set):
                    break
                yield key, rank, source, len(newly_covered), len(
                    shingle_set & self.sets[source]
                ), 1 - len(uncovered) / len(shingle_set)

    def score_article_pairs(self):
        def score_pair(a, b):
            if a not in self.sets or b not in self.sets:
                return None, None, None
            pair = Pair(a, b, self.sets[a], self.sets[b])
            return pair.jaccard, pair.estimate(), pair.buckets()

        return [
            (request_id, *score_pair(a, b))
            for request_id, a, b in self.requests("articles")
        ]

    def batch_similarity_matrix(self):
        batch_ids = {key: row.batch_id for key, row in self.submissions.items()}
        batch_pairs = [
            p
            for p in all_pairs(self.submission_sets)
            if batch_ids[p.a] is not None and batch_ids[p.a] == batch_ids[p.b]
        ]
        return [
            (batch_ids[p.a], p.a, p.b, p.jaccard, p.estimate()) for p in batch_pairs
        ]

    def lsh_exact_verified(self):
        return [
            (p.a, p.b, p.jaccard, p.estimate())
            for p in self.pairs
            if p.jaccard >= 0.7 and p.buckets(100, 5)
        ]

    def submissions_against_archive(self):
        return [
            (p.a, p.b, p.shared, p.jaccard)
            for p in self.archive_pairs
            if p.jaccard >= 0.7
        ]

    def nearest_articles(self):
        return [
            (key, rank, *neighbour)
            for key, neighbours in self.near(0.5).items()
            for rank, neighbour in enumerate(
                sorted(neighbours.items(), key=lambda entry: (-entry[1], entry[0]))[:5],
                1,
            )
        ]

    def identical_shingle_sets(self):
        groups = group_by_key(
            (shingle_set, key)
            for key, shingle_set in shingle_lines(self.lines()).items()
        )
        return [
            (key, min(ids), len(ids), len(shingle_set))
            for shingle_set, ids in groups.items()
            for key in ids
            if len(ids) > 1
        ]

    def contained_articles(self):
        return [
            (inner, outer, p.shared / len(self.sets[inner]), p.jaccard)
            for p in self.pairs
            for inner, outer in ((p.a, p.b), (p.b, p.a))
            if len(self.sets[inner]) < len(self.sets[outer])
            if p.shared / len(self.sets[inner]) >= 0.9 and p.jaccard < 0.8
        ]

    def shared_passages(self):
        rows = []
        for pair in (p for p in self.archive_pairs if p.jaccard >= 0.3):
            tokens = words(self.submissions[pair.a].body)
            hits = [
                crc(";".join(ngram)) in pair.set_b for ngram in word_ngrams(tokens, 3)
            ]
            for hit, positions in groupby(range(len(hits)), hits.__getitem__):
                positions = list(positions)
                if hit:
                    first, last = positions[0] + 1, positions[-1] + 3
                    rows.append(
                        (
                            pair.a,
                            pair.b,
                            first,
                            last,
                            " ".join(tokens[first - 1 : last]),
                        )
                    )
        return rows

    def revision_drift(self):
        def jaccard(first, second):
            return (
                len(first & second) / len(first | second) if first and second else None
            )

        upserts = {
            row.change_id: row
            for row in self.rows("article_changes")
            if row.op == "put"
        }
        history = group_by_key(
            (key, shingles(words(body))) for key, body in self.bodies.items()
        )
        rows = []
        for row in sorted(
            upserts.values(), key=lambda row: (row.changed_at, row.change_id)
        ):
            revisions = history[row.article_id]
            current = shingles(words(row.body))
            scores = (
                (jaccard(current, revisions[-1]), jaccard(current, revisions[0]))
                if revisions
                else (None, None)
            )
            revisions.append(current)
            rows.append((row.change_id, row.article_id, len(revisions), *scores))
        return rows

    def earliest_source(self):
        rows = []
        for key, neighbours in build_adjacency(
            (p.a, p.b, p.estimate()) for p in self.pairs if p.estimate() >= 0.8
        ).items():
            if self.articles[key].published_at and (
                sources := self.earlier(key, neighbours)
            ):
                source_time, source = min(map(self.when, sources))
                rows.append(
                    (
                        key,
                        len(sources),
                        source,
                        neighbours[source],
                        (self.when(key)[0] - source_time) // SECOND,
                    )
                )
        return rows

    def copy_lineage(self):
        adjacency, lineage = self.near(0.7), {}
        for _, key in sorted(
            self.when(key) for key in self.sets if self.articles[key].published_at
        ):
            lineage[key] = (key, None, None, key, 0)
            if sources := self.earlier(key, adjacency[key]):
                *_, parent = min(
                    (-adjacency[key][source], *self.when(source)) for source in sources
                )
                lineage[key] = (
                    key,
                    parent,
                    adjacency[key][parent],
                    lineage[parent][3],
                    lineage[parent][4] + 1,
                )
        return list(lineage.values())

    def feed_overlap(self):
        feed_by_id = {
            key: self.articles[key].feed
            for key in self.sets
            if self.articles[key].feed is not None
        }
        sizes = Counter(feed_by_id.values())
        edges = [
            (a, b)
            for a, neighbours in self.near(0.8).items()
            for b in neighbours
            if a in feed_by_id and b in feed_by_id
        ]
        source_ids = group_by_key(((feed_by_id[a], feed_by_id[b]), a) for a, b in edges)
        return [
            (*feeds, len(ids), len(set(ids)), len(set(ids)) / sizes[feeds[0]])
            for feeds, ids in source_ids.items()
        ]

    def similar_groups(self):
        components = find_components(
            self.bodies,
            build_adjacency((p.a, p.b, 1) for p in self.pairs if p.is_banded_match),
        )
        sizes = Counter(components.values())
        return [
            (key, group_id, sizes[group_id]) for key, group_id in components.items()
        ]

    def group_summary(self):
        adjacency, rows = self.near(0.8), []
        for group_id, ids in group_by_key(
            (group_id, key)
            for key, group_id in find_components(list(adjacency), adjacency).items()
        ).items():
            _, centre = min((-len(adjacency[key]), key) for key in ids)
            feeds = {self.articles[key].feed for key in ids} - {None}
            n_edges = sum(len(adjacency[key]) for key in ids) // 2
            rows.append(
                (
                    group_id,
                    len(ids),
                    n_edges,
                    len(feeds),
                    centre,
                    max(shortest_distances(adjacency, centre).values()),
                )
            )
        return rows

    def groups_by_threshold(self):
        levels = [
            find_components(self.sets, self.near(threshold))
            for threshold in (0.7, 0.8, 0.9)
        ]
        return [(key, *(level[key] for level in levels)) for key in self.sets]

    def regroup_after_changes(self):
        old = find_components(self.sets, self.near(0.8))
        edges = (
            (p.a, p.b, 1) for p in all_pairs(self.changed_sets) if p.jaccard >= 0.8
        )
        new = find_components(self.changed_sets, build_adjacency(edges))
        return [
            (key, old.get(key), new.get(key))
            for key in old | new
            if old.get(key) != new.get(key)
        ]

    def method_accuracy(self):
        ground_truth = {p for p in self.pairs if p.jaccard >= 0.7}
        estimated = {p for p in self.pairs if p.estimate(200) >= 0.7}
        rows = []
        for method, predicted in (
            ("minhash", estimated),
            ("lsh", {p for p in estimated if p.buckets(200, 10)}),
        ):
            true_positives = len(predicted & ground_truth)
            precision_recall = (
                true_positives / len(pairs) if pairs else None
                for pairs in (predicted, ground_truth)
            )
            rows.append(
                (
                    method,
                    true_positives,
                    len(predicted - ground_truth),
                    len(ground_truth - predicted),
                    *precision_recall,
                )
            )
        return rows

    def missing_score_reasons(self):
        def get_reason(p):
            is_match = p.jaccard >= 0.7
            is_estimated_match = p.estimate(200) >= 0.7
            if is_match != is_estimated_match:
                return "underestimated" if is_match else "overestimated"
            return "missed_by_bands" if is_match and not p.buckets(200, 10) else None

        return [
            (p.a, p.b, p.jaccard, p.estimate(200), p.buckets(200, 10), get_reason(p))
            for p in self.pairs
            if get_reason(p)
        ]

    def estimate_error(self):
        bins = group_by_key(
            (10 * p.shared // p.union, p) for p in self.pairs if p.jaccard >= 0.5
        )
        rows = []
        for count, (bin_index, pairs) in product((20, 100, 200), bins.items()):
            errors = [abs(p.jaccard - p.estimate(count)) for p in pairs]
            means = (
                fmean(p.jaccard for p in pairs),
                fmean(p.estimate(count) for p in pairs),
                fmean(errors),
            )
            rows.append((count, bin_index, len(pairs), *means, max(errors)))
        return rows

    def banding_curve(self):
        bins = group_by_key(
            (20 * p.shared // p.union, p) for p in self.pairs if p.jaccard >= 0.5
        )
        return [
            (
                bin_index,
                len(pairs),
                sum(p.buckets(200, 10) > 0 for p in pairs),
                sum(1 - (1 - p.jaccard**10) ** 20 for p in pairs),
            )
            for bin_index, pairs in bins.items()
        ]

    def band_size_sweep(self):
        matches = {p for p in self.pairs if p.estimate() >= 0.7}
        candidates = {
            size: {p for p in self.pairs if p.buckets(100, size)}
            for size in (4, 5, 10, 20)
        }
        return [
            (size, len(pairs), len(pairs & matches), len(matches - pairs))
            for size, pairs in candidates.items()
        ]

    def threshold_sweep(self):
        flagged = {
            pct: [p for p in self.pairs if 100 * p.shared >= pct * p.union]
            for pct in range(50, 101, 5)
        }
        return [
            (pct, len(pairs), len({key for p in pairs for key in (p.a, p.b)}))
            for pct, pairs in flagged.items()
        ]

    def shingle_size_sweep(self):
        sets = {size: shingle_texts(self.bodies, size) for size in (1, 2, 3)}
        pairs_by_size = {
            size: [(p.a, p.b) for p in all_pairs(sets[size]) if p.jaccard >= 0.8]
            for size in sets
        }
        pair_counts = Counter(
            pair for pairs in pairs_by_size.values() for pair in pairs
        )
        return [
            (
                size,
                len(sets[size]),
                sum(map(len, sets[size].values())),
                len(pairs),
                sum(pair_counts[p] == 1 for p in pairs),
            )
            for size, pairs in pairs_by_size.items()
        ]

    def corpus_profile(self):
        tokenized = [(row.corpus, words(row.line)) for row in self.rows("corpus_lines")]
        corpora = group_by_key(
            (corpus, tokens) for corpus, tokens in tokenized if len(tokens) > 3
        )
        rows = []
        for corpus, records in corpora.items():
            lengths = [len(record) - 1 for record in records]
            counts = len(records), len({record[0] for record in records})
            n_shingles = sum(len(shingles(record[1:])) for record in records)
            rows.append(
                (
                    corpus,
                    *counts,
                    sum(lengths),
                    median_low(lengths),
                    max(lengths),
                    n_shingles,
                )
            )
        return rows

    def bucket_size_profile(self):
        sets = shingle_lines(self.lines(), 1).values()
        bucket_sizes = Counter(
            bucket
            for shingle_set in sets
            for bucket in enumerate(bands(signature(shingle_set)))
        )
        bins = group_by_key(
            ((band, 1 << (n.bit_length() - 1)), n)
            for (band, _), n in bucket_sizes.items()
        )
        return [
            (
                *key,
                len(sizes),
                sum(sizes),
                max(sizes),
                sum(n * (n - 1) // 2 for n in sizes),
            )
            for key, sizes in bins.items()
        ]

    def common_shingles(self):
        occurrences = self.shingle_uses()
        ranking = sorted(
            (-len({key for key, _ in entries}), shingle)
            for shingle, entries in occurrences.items()
        )
        rows = []
        for rank, (neg_count, shingle) in enumerate(ranking[:1000], 1):
            feeds = {self.articles[key].feed for key, _ in occurrences[shingle]} - {
                None
            }
            rows.append(
                (
                    rank,
                    shingle,
                    -neg_count,
                    len(feeds),
                    min(";".join(ngram) for _, ngram in occurrences[shingle]),
                )
            )
        return rows

    def shingle_collisions(self):
        occurrences = self.shingle_uses()
        texts_by_shingle = {
            shingle: {" ".join(ngram) for _, ngram in entries}
            for shingle, entries in occurrences.items()
        }
        return [
            (
                shingle,
                len(texts),
                min(texts),
                max(texts),
                len({key for key, _ in occurrences[shingle]}),
            )
            for shingle, texts in texts_by_shingle.items()
            if len(texts) > 1
        ]

    def learn_threshold(self):
        rows = []
        for method, score_fn in (
            ("jaccard", lambda p: p.jaccard),
            ("estimate", lambda p: p.estimate()),
        ):
            splits = group_by_key(
                (row.review_id % 5 == 0, (score_fn(pair), row.is_copy))
                for row, pair in self.reviews
            )
            errors = {
                (held_out, pct): sum(
                    (score >= pct / 100) != label for score, label in splits[held_out]
                )
                for held_out, pct in product((False, True), range(1, 101))
            }
            best = -min((errors[False, pct], -pct) for pct in range(1, 101))[1]
            rows.append(
                (
                    method,
                    best,
                    len(splits[False]),
                    errors[False, best],
                    len(splits[True]),
                    errors[True, best],
                )
            )
        return rows

    def calibrate_estimate(self):
        labels_by_level = group_by_key(
            (pair.equal(), row.is_copy) for row, pair in self.reviews
        )
        levels = sorted(
            (n_equal, len(labels), sum(labels))
            for n_equal, labels in labels_by_level.items()
        )

        def copy_rate(first, last):
            _, review_counts, copy_counts = zip(*levels[first : last + 1])
            return sum(copy_counts) / sum(review_counts)

        return [
            (
                *level,
                max(
                    min(copy_rate(first, last) for last in range(i, len(levels)))
                    for first in range(i + 1)
                ),
            )
            for i, level in enumerate(levels)
        ]

    def tune_banding(self):
        rows = []
        for count, size in product((20, 100, 200), (3, 4, 5, 10)):
            confusion_matrix = Counter(
                (row.is_copy, pair.buckets(count, size) > 0)
                for row, pair in self.reviews
            )
            rows.append(
                (
                    count,
                    size,
                    confusion_matrix[True, False],
                    confusion_matrix[False, True],
                )
            )
        best = min(rows, key=lambda row: (row[2] + row[3], row[0], -row[1]))
        return [(*row, row == best) for row in rows]

    def build_signature_index(self):
        return [
            (
                key,
                len(words(self.bodies[key])),
                join_with_commas(signature(shingle_set)),
                join_with_commas(bands(signature(shingle_set))),
            )
            for key, shingle_set in self.sets.items()
        ]

    def probe_signature_index(self):
        candidates = group_by_key((p.a, p) for p in self.archive_pairs if p.buckets())
        rows = []
        for key in self.submissions:
            matches = [
                (p.b, p.estimate()) for p in candidates[key] if p.estimate() >= 0.8
            ]
            best = min(
                matches, key=lambda match: (-match[1], match[0]), default=(None, None)
            )
            rows.append((key, len(candidates[key]), len(matches), *best))
        return rows

    def merge_changes_into_index(self):
        change_ids = {key: row.change_id for key, row in self.last_changes.items()}
        return [
            (
                key,
                change_ids.get(key),
                join_with_commas(signature(shingle_set)),
                join_with_commas(bands(signature(shingle_set))),
            )
            for key, shingle_set in self.changed_sets.items()
        ]

    def pair_changes_after_merge(self):
        old, new = (
            {(p.a, p.b): p.estimate() for p in pairs if p.estimate() >= 0.8}
            for pairs in (self.pairs, all_pairs(self.changed_sets))
        )
        change_types = {
            (False, True): "added",
            (True, False): "removed",
            (True, True): "rescored",
        }
        changed = [pair for pair in old | new if old.get(pair) != new.get(pair)]
        return [
            (
                *pair,
                change_types[pair in old, pair in new],
                old.get(pair),
                new.get(pair),
            )
            for pair in changed
        ]

    def stream_signature_store(self):
        return [
            (key, len(tokens), join_with_commas(signature(shingles(tokens))))
            for key, tokens in parse_line_records(self.lines()).items()
        ]

    def stream_archive_alerts(self):
        return [
            (p.a, p.b, self.submissions[p.a].feed, p.estimate())
            for p in self.archive_pairs
            if p.is_banded_match
        ]

    def stream_daily_copy_rate(self):
        copy_ids = {p.a for p in self.archive_pairs if p.estimate() >= 0.8}
        valid_rows = [
            row
            for row in self.submissions.values()
            if row.feed is not None and row.written_at
        ]
        daily_flags = group_by_key(
            ((row.feed, row.written_at.date()), row.submission_id in copy_ids)
            for row in valid_rows
        )
        return [
            (*key, len(flags), sum(flags), sum(flags) / len(flags))
            for key, flags in daily_flags.items()
        ]

    def stream_similar_pairs(self):
        valid_rows = [row for row in self.submissions.values() if row.written_at]
        event_times = {
            row.submission_id: row.written_at
            for row in valid_rows
            if abs(row.received_at - row.written_at) <= DAY
        }
        pairs = all_pairs(
            {
                key: shingle_set
                for key, shingle_set in self.submission_sets.items()
                if key in event_times
            }
        )
        gaps = [(p, abs(event_times[p.a] - event_times[p.b])) for p in pairs]
        return [
            (p.a, p.b, p.estimate(), gap // SECOND)
            for p, gap in gaps
            if gap <= DAY and p.is_banded_match
        ]

    def stream_bucket_bursts(self):
        buckets = group_by_key(
            ((event_time.date(), event_time.hour, *bucket), key)
            for key, shingle_set in self.submission_sets.items()
            if (event_time := self.submissions[key].written_at)
            for bucket in enumerate(bands(signature(shingle_set), 10))
        )
        return [
            (*bucket, len(ids), min(ids))
            for bucket, ids in buckets.items()
            if len(ids) >= 5
        ]

    def stream_maintained_pairs(self):
        return [
            (p.a, p.b, p.estimate())
            for p in all_pairs(self.changed_sets)
            if p.is_banded_match
        ]
