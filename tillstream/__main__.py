"""Entry point for `python -m tillstream` and `spark-submit`."""

import sys

from tillstream.cli import main

sys.exit(main())
