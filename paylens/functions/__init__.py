"""Column expressions: flags, ratios, tiers and date rules, all JVM-side."""

from .columns import *
