"""Run a corpus operator from the command line, as in `python -m playtally.llm token-counts --folder DIR`."""

import sys

from playtally.cli import main
from playtally.llm.queries import QUERIES

if __name__ == "__main__":
    sys.exit(main(commands=QUERIES))
