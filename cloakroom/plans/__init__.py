"""De-identification rules, config validation and the jobs that publish a release."""
