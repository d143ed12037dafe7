"""Output storage: the run ledger, the warehouse and the tables of incremental jobs."""
