"""DataFrame-to-DataFrame operators: collation, directories, classifiers, reports."""
