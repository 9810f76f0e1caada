"""Pattern mining and predictive models trained on ledger transactions.

Every model trains on its full history. Iterative models pre-aggregate the history once, so the
number of passes over the transactions does not depend on convergence.
"""
