"""DataFrame -> DataFrame building blocks.

``extract`` (raw log to daily rows), ``windows`` (observation and label
windows), ``features``, ``labels``, ``enrich``, ``joins``, ``sampling``,
``vectors``, ``model``, ``metrics`` and ``retention``.
"""
