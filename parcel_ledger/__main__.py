"""Entry point for ``python -m parcel_ledger`` and ``spark-submit``."""

import sys

from parcel_ledger.cli import main

sys.exit(main())
