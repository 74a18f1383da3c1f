"""``python -m hotelpulse``: see :mod:`hotelpulse.cli`."""

import sys

from hotelpulse.cli import main

sys.exit(main())
