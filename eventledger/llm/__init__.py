"""Text corpus preprocessing for language model training: filtering, deduplication, mixing and tokenization.

Unless documented otherwise, each operator takes a DataFrame of documents and returns the same rows with added columns.
All operators handle edge cases consistently:

- null text is treated as an empty string, and long text is never truncated;
- duplicate rows and rows with duplicate or null keys are separate documents, each with its own result;
- empty input produces an empty result with the usual schema;
- output columns overwrite input columns of the same name, and all other columns pass through.

Nothing else in the library depends on this package.
"""
