"""Job entry points that take directory paths. Each validates its input, leaves it unchanged and returns its result.

Every output directory is a :class:`feedsift.sources.store.Store`, so a job can be safely interrupted
or rerun at any time, and one job's output can be used as another's input.
"""
