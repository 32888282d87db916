"""End-to-end jobs.  Each public function takes ``(spark, base_dir, **params)``,
reads the delivered tables under ``base_dir`` and returns the job's result
DataFrame; the ``run_*`` variants also write their side outputs."""
