"""Builders for small landed pages (all made up for the tests)."""

import json


def search_body(items, next_token="tok"):
    body = {"items": items}
    if next_token:
        body["nextPageToken"] = next_token
    return json.dumps(body)


def search_item(video_id, published="2026-05-31T10:00:00Z", channel="UCabc", title="news today"):
    item = {"id": {"kind": "video#video"}, "snippet": {"publishedAt": published, "channelId": channel, "title": title}}
    if video_id is not None:
        item["id"]["videoId"] = video_id
    return item


def detail_item(video_id, views="10", likes="2", caption="true", duration="PT1M", topics=None, category="10"):
    item = {"id": video_id, "snippet": {"categoryId": category},
            "statistics": {"viewCount": views, "commentCount": "1"},
            "contentDetails": {"duration": duration, "caption": caption}}
    if likes is not None:
        item["statistics"]["likeCount"] = likes
    if topics is not None:
        item["topicDetails"] = {"topicCategories": topics}
    return item
