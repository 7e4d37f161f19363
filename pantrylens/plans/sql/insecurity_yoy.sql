SELECT * FROM yearly_changes
