"""Reports, load jobs and integrity jobs, one public function per job."""
