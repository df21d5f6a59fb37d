"""cardwatch: a Spark warehouse for card transactions with fraud detection and reporting.

Daily deliveries of transactions, payment terminals and blacklisted passports
are validated, loaded into append-only facts and a type-2 terminal history,
judged by five fraud rules into an append-only ledger, and published as a
fraud report that can be rebuilt for any time window.
"""
