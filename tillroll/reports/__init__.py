"""Reports implemented as DataFrame transformations that perform no writes.

Parameters named ``transactions``, ``companies`` or ``cards`` expect a typed table with a unique
``id``, as in the ledger. Parameters prefixed with ``clean_`` expect a silver table, which may have
null or duplicate keys. Where possible, reports aggregate transactions to one row per key before
joining. The join strategy is left to Spark, which broadcasts only small tables.
"""
