"""Models and jobs: the hospital star schema and the loads, reports and queries over it."""
