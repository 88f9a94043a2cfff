"""Command line: ``python -m millstream JOB BASE OUT [--master local[8]]``.

JOB is a writing job of :mod:`millstream.plans.outputs`; BASE is the folder of
the captured tables and OUT the output folder.
"""

from __future__ import annotations

import argparse

from millstream.plans.outputs import RUNNERS
from millstream.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="millstream")
    parser.add_argument("job", choices=sorted(RUNNERS))
    parser.add_argument("base")
    parser.add_argument("out")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--shuffle-partitions", type=int, default=8)
    args = parser.parse_args()
    spark = build_session(args.master, args.shuffle_partitions)
    RUNNERS[args.job](spark, args.base, args.out)


if __name__ == "__main__":
    main()
