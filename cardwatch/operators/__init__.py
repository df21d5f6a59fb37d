"""DataFrame operators: control log, loads, terminal history, rules, ledger, report, monitoring."""
