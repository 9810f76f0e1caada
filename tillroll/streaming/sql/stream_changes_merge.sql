SELECT * FROM ${transaction_changes_merge}
