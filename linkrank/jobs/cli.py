"""Command line for the batch jobs.

    spark-submit --py-files linkrank.zip linkrank/jobs/cli.py rank \\
        --input dumps/ --output out/run-1 --variant spectral --threshold 10 --rounds 5
    python -m linkrank.jobs.cli pagerank --input dumps/ --output out/pr
    python -m linkrank.jobs.cli vectors --input dumps/ --authorities out/auth --hubs out/hub --rounds 30
    python -m linkrank.jobs.cli gramian --input dumps/ --output out/gram --threshold 1 --rounds 50 --raw

``--input`` is a folder (or glob) of edge-list text files. Malformed lines go to
``<output>.quarantine``; round state for resuming goes to ``<output>.state``
(``vectors`` names both after its authorities). ``rank`` and ``gramian`` write
``(id,(authority,hub))`` lines, the others ``(id,score)``.
"""

from __future__ import annotations

import argparse

from linkrank.jobs import edge_files as J
from linkrank.session import build_session
from linkrank.sources.edge_text import edge_lines_from_text, score_pair_lines, score_vector_lines, write_text_new


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="linkrank")
    sub = parser.add_subparsers(dest="command", required=True)
    rank = sub.add_parser("rank", help="hub and authority scores of an edge-list file set")
    rank.add_argument("--input", required=True)
    rank.add_argument("--output", required=True)
    rank.add_argument("--variant", default="spectral", choices=J.VARIANTS)
    rank.add_argument("--threshold", type=int, default=10)
    rank.add_argument("--rounds", type=int, default=5)
    pr = sub.add_parser("pagerank", help="PageRank of an edge-list file set")
    pr.add_argument("--input", required=True)
    pr.add_argument("--output", required=True)
    pr.add_argument("--tol", type=float, default=1e-4)
    vectors = sub.add_parser("vectors", help="authorities and hubs from equal seeds, each in a folder of its own")
    vectors.add_argument("--input", required=True)
    vectors.add_argument("--authorities", required=True)
    vectors.add_argument("--hubs", required=True)
    vectors.add_argument("--rounds", type=int, default=30)
    gramian = sub.add_parser("gramian", help="scores from equal seeds, divided by the top co-citation eigenvalue")
    gramian.add_argument("--input", required=True)
    gramian.add_argument("--output", required=True)
    gramian.add_argument("--threshold", type=int, default=1)
    gramian.add_argument("--rounds", type=int, default=50)
    gramian.add_argument("--raw", action="store_true", help="leave the scores unnormalised")
    args = parser.parse_args(argv)

    spark = build_session()
    lines = edge_lines_from_text(spark, args.input)
    if args.command == "rank":
        J.rank_edge_file(spark, lines, args.output, args.variant, args.threshold, args.rounds)
    elif args.command == "vectors":
        J.edge_file_score_vectors(spark, lines, args.authorities, args.hubs, args.rounds)
    elif args.command == "gramian":
        scores = J.edge_file_gramian(spark, lines, args.rounds, args.threshold, f"{args.output}.quarantine", not args.raw)
        write_text_new(score_pair_lines(scores, "authority", "hub"), args.output)
    else:
        ranks = J.edge_file_pagerank(spark, lines, args.tol, quarantine_dir=f"{args.output}.quarantine")
        write_text_new(score_vector_lines(ranks, "rank"), args.output)


if __name__ == "__main__":
    main()
