"""Multi-branch banking jobs: transfers, two-phase settlement, sagas, recovery and audits."""
