"""Disable Hypothesis deadlines, since examples compete with Spark for machine resources."""

from hypothesis import settings

settings.register_profile("beside_spark", deadline=None)
settings.load_profile("beside_spark")
