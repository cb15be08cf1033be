"""Table-level jobs: staging, marts, cohort and revenue analytics, quality reports."""
