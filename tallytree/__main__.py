"""Entry point for `python -m tallytree` and for `spark-submit`."""

import sys

from tallytree.cli import main

sys.exit(main())
