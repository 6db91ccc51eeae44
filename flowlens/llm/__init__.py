"""Operators that prepare text for language-model training."""

import sys

from flowlens.runtime import ship_by_value

ship_by_value(sys.modules[__name__])
