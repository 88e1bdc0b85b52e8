"""Reading tables and files, importing landed files, exporting results and keeping stores."""
