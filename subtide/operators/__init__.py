"""DataFrame-to-DataFrame transformations.

Arguments are named after the table they expect: ``subscribers``, ``emails`` and ``payments`` are the
silver tables, including duplicates, and ``dimension`` is the subscriber dimension with one row per subscriber.
"""
