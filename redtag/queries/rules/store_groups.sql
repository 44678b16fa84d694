-- uses: group_clusters
SELECT store, cluster_group_id FROM store_master JOIN group_clusters USING (cluster_value)
