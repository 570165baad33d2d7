"""Entry points that read a study's tables from a folder and run one analysis."""
