"""End-to-end jobs (``jobs``) and the named reports over a lake root
(``reports``)."""
