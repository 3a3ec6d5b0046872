"""Fraud analytics queries. They read the shop's raw tables unless documented otherwise.

Conventions used throughout this package:

* ``is_flagged`` is the shop's own fraud label. Only true counts as flagged; null does not.
* Every row is counted once regardless of status, including duplicates with different ids.
* Strings are compared exactly, and nulls form a separate group.
* "Fraud statistics" are ``n``, ``flagged``, ``amount``, ``fraud_amount`` and ``fraud_rate``.
"""
