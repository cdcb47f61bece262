"""CLI entry point for `python -m quarterbook` and `spark-submit quarterbook/__main__.py`."""

import sys

from quarterbook.cli import main

sys.exit(main())
